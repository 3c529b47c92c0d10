from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from erari.llm import shards
from erari.llm.arrays import mix_hash64

NUM_SHARDS = 30


@pytest.mark.parametrize(
    ("most_without_relays", "parcels_per_shard"), [(NUM_SHARDS, NUM_SHARDS), (1, 6)]
)
def test_relays_preserve_global_hash_counts_with_fewer_messages(
    spark, monkeypatch, most_without_relays, parcels_per_shard
):
    monkeypatch.setattr(shards, "_MOST_SHARDS_WITHOUT_RELAYS", most_without_relays)
    sharded_df = shards.with_shard(spark.range(30_000), NUM_SHARDS, "id").withColumn(
        "value", F.expr("id % 3 * id % 11000")
    )

    def compute_hashes(table):
        return mix_hash64(table["value"].to_numpy().astype(np.uint64))

    responses = shards.count_hashes_globally(
        sharded_df, NUM_SHARDS, compute_hashes
    ).toArrow()
    input_table = sharded_df.toArrow()
    expected = Counter(input_table["value"].to_pylist())
    for shard in range(NUM_SHARDS):
        shard_rows, shard_responses = (
            table.filter(pc.field("shard") == shard)
            for table in (input_table, responses)
        )
        counts = shards.lookup_global_counts(
            compute_hashes(shard_rows), NUM_SHARDS, shard_responses
        )
        assert counts.tolist() == [
            expected[value] for value in shard_rows["value"].to_pylist()
        ]
        assert len(shard_responses) <= parcels_per_shard
