"""Trigram similarity self-join that avoids comparing all pairs of texts.

MinHash LSH generates candidate pairs, which are then verified exactly. Texts with a lot of shared
wording produce oversized buckets; these are split by the texts' rarest trigrams without losing
any qualifying pair (prefix filtering; Bayardo et al., 2007). Bucket sizes are never capped.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.operators.reshape import prepare_for_skew_join, with_column_evaluated_once
from erari.session import get_shuffle_partitions
from erari.workspace import materialize

_HASHES_PER_BAND = 6
_TEXTS_PER_TILE = 256


def extract_trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def find_similar_pairs(
    texts: DataFrame,
    threshold: float,
    false_negative_rate: float = 0.002,
    crowd_size: int = 4,
) -> DataFrame:
    """Return ``(text_a, text_b, similarity)`` for distinct ``text`` values with Jaccard similarity >= ``threshold``.

    A pair exactly at the threshold is missed with probability ``false_negative_rate``, and more
    similar pairs far less often. Buckets with more than ``crowd_size`` texts are split.
    """
    num_bands = max(
        1,
        math.ceil(
            math.log(false_negative_rate)
            / math.log1p(-(min(threshold, 0.99) ** _HASHES_PER_BAND))
        ),
    )
    trigram_sets = materialize(
        _build_trigram_sets(
            texts.repartition(get_shuffle_partitions(texts.sparkSession), "text")
        )
    )
    members = _filter_shared_buckets(_assign_minhash_buckets(trigram_sets, num_bands))
    is_oversized = F.col("members") > crowd_size
    split_members = _filter_shared_buckets(
        _split_by_rare_trigrams(members.filter(is_oversized), trigram_sets, threshold)
    )
    candidate_pairs = (
        _generate_candidate_pairs(
            members.filter(~is_oversized).unionByName(split_members), threshold
        )
        .join(trigram_sets.toDF("text_a", "grams_a"), "text_a")
        .join(trigram_sets.toDF("text_b", "grams_b"), "text_b")
    )
    return (
        with_column_evaluated_once(
            candidate_pairs, "shared", F.size(F.array_intersect("grams_a", "grams_b"))
        )
        .withColumn(
            "similarity",
            F.col("shared") / (F.size("grams_a") + F.size("grams_b") - F.col("shared")),
        )
        .filter(F.col("similarity") >= threshold)
        .select("text_a", "text_b", "similarity")
    )


def _build_trigram_sets(texts: DataFrame) -> DataFrame:
    """Return each text with its ``grams`` sorted by ascending frequency. Texts without trigrams are dropped."""
    grams = texts.select(
        "text", F.explode(extract_trigrams(F.col("text"))).alias("gram")
    )
    return (
        grams.join(
            prepare_for_skew_join(
                grams.groupBy("gram").agg(F.count("*").alias("uses"))
            ),
            "gram",
            "left",
        )
        .groupBy("text")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "gram"))).gram.alias("grams"))
    )


def _assign_minhash_buckets(trigram_sets: DataFrame, num_bands: int) -> DataFrame:
    """Return one bucket row per text and band. Uses NumPy to vectorize the hundreds of hashes per trigram."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, _HASHES_PER_BAND), dtype=np.uint64
        )
        | 1
    )

    @F.arrow_udf("array<bigint>")
    def compute_buckets(gram_hashes: pa.Array) -> pa.Array:
        flat_hashes = gram_hashes.flatten().to_numpy().view(np.uint64)
        offsets = gram_hashes.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        bucket_keys = [
            sum(
                np.minimum.reduceat(flat_hashes * factor, starts) * factor
                for factor in band
            )
            for band in multipliers
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(offsets)) * num_bands,
            np.column_stack(bucket_keys).ravel().view(np.int64),
        )

    hashes = F.transform("grams", lambda gram: F.xxhash64(gram))
    return trigram_sets.select(
        "text",
        F.size("grams").alias("size"),
        F.lit(True).alias("as_smaller"),
        F.explode(compute_buckets(hashes)).alias("bucket"),
    )


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep rows in buckets that can yield a pair, adding per-bucket ``members`` and ``smaller_ones`` counts."""
    members = materialize(members)
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.count_if("as_smaller").alias("smaller_ones")
    )
    shared_buckets = bucket_sizes.filter(
        (F.col("members") > 1) & (F.col("smaller_ones") > 0)
    )
    return materialize(members.join(prepare_for_skew_join(shared_buckets), "bucket"))


def _split_by_rare_trigrams(
    members: DataFrame, trigram_sets: DataFrame, threshold: float
) -> DataFrame:
    """Assign each member to one sub-bucket per rare trigram, ignoring common wording (prefix filtering).

    For two sets with similarity at least ``t``, the fraction of unmatched trigrams is at most ``1 - t``
    in the larger set and ``(1 - t) / (1 + t)`` in the smaller. Their rarest shared trigram therefore
    falls within the corresponding prefixes; ``as_smaller`` flags sub-buckets in the shorter prefix.
    """

    def max_unmatched(fraction: float) -> Column:
        return F.floor(F.col("size") * fraction + 1e-9).cast("int")

    prefixes = trigram_sets.withColumn("size", F.size("grams")).select(
        "text", F.slice("grams", 1, max_unmatched(1 - threshold) + 1)
    )
    return (
        members.join(prefixes.toDF("text", "rarest"), "text")
        .select("*", F.posexplode("rarest").alias("rarer", "gram"))
        .select(
            "text",
            "size",
            (F.col("rarer") <= max_unmatched((1 - threshold) / (1 + threshold))).alias(
                "as_smaller"
            ),
            F.xxhash64("bucket", "gram").alias("bucket"),
        )
    )


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return distinct pairs of similar size that share a bucket. Buckets that are still large are salted into tiles."""
    member = F.struct("size", "text")
    smaller = F.col("smaller")
    larger = F.col("larger")
    num_tiles = F.ceil(F.col("smaller_ones") / _TEXTS_PER_TILE)
    assigned_tile = F.pmod(F.xxhash64("text"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    return (
        members.filter("as_smaller")
        .select("bucket", assigned_tile.alias("tile"), member.alias("smaller"))
        .join(
            members.select("bucket", all_tiles.alias("tile"), member.alias("larger")),
            ["bucket", "tile"],
        )
        .filter((smaller < larger) & (smaller["size"] / larger["size"] >= threshold))
        .select(
            F.least(smaller.text, larger.text), F.greatest(smaller.text, larger.text)
        )
        .toDF("text_a", "text_b")
        .distinct()
    )
