"""Mixing sources to target weights by hash-threshold sampling.

To sample a source at 1.4 times its size, every document is included once, and those whose hash is
below a threshold are included a second time. The threshold comes from a histogram of sizes by hash
bucket, in which only the boundary bucket is refined. Documents are never sorted or shuffled. For a
given seed the samples are nested: a larger target selects a superset of a smaller one.

Null is treated as a regular source. Sources are never collected to the driver, so there may be any
number of them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erari.llm.frames import text_key, wrap_in_struct
from erari.llm.words import count_words
from erari.operators.ordered import id_to_block, with_running_totals
from erari.operators.reshape import union_all
from erari.session import apply_required_settings
from erari.workspace import materialize, materialize_with_metrics

_HASH_BITS = 60
_BITS_PER_HISTOGRAM = 12

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def weight_by_name(weights: dict[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def weight_round_robin(pattern: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(F.asc_nulls_last("source")).withColumn(
            "place", F.monotonically_increasing_id()
        )
        numbered = with_running_totals(
            materialize(ordered),
            [],
            "place",
            id_to_block("place"),
            {"sources": F.lit(1)},
        )
        weights = F.lit([float(weight) for weight in pattern])
        weight_index = (F.col("sources_below") % len(pattern)).cast("int")
        return numbered.select(
            *sources.columns, F.get(weights, weight_index).alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` has each source's ``source_size``, ``target``, full ``epochs`` and ``threshold``."""

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def decisions(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for each input row."""
        return self._with_copies(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "key.source",
        )

    def rows(self) -> DataFrame:
        """Return the input rows with all their columns, each repeated as many times as it was sampled."""
        keyed = wrap_in_struct(self.documents).withColumns(_key_and_hash(self.seed))
        return (
            self._with_copies(keyed)
            .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
            .select("row.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = F.col("epochs") + (F.col("hash") < F.col("threshold")).cast("int")
        return df.join(self.sources, "key").withColumn("copies", copies.cast("int"))


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` rows with a budget of ``volume`` times their total word count.

    The budget is split across sources by weight. Each source is capped at ``max_epochs`` times its
    size; the excess is redistributed, and is dropped only if every source is capped. A source's
    sampled word count differs from its target by at most half the size of the boundary document.

    Null text has size 0, and texts are never truncated. Duplicate rows (same id and text, including
    null ids) each count and get the same sampling decision. Empty input yields an empty mix.
    The result does not depend on partitioning.
    """
    apply_required_settings(documents.sparkSession)
    sizes = materialize(
        wrap_in_struct(documents)
        .withColumns(_key_and_hash(seed))
        .select("row.doc_id", "key", "hash", count_words("row.text").alias("size"))
    )
    sources = materialize(
        weighting(sizes.groupBy("key.source").agg(F.sum("size").alias("source_size")))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = _with_targets(sources, volume, max_epochs).select(
        F.struct("source").alias("key"), "source_size", "target", epochs.alias("epochs")
    )
    budgets = targets.select(
        "key",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"),
    )
    thresholds = _compute_hash_thresholds(sizes, budgets.filter(F.col("budget") > 0))
    return MixPlan(
        documents,
        sizes,
        materialize(targets.join(thresholds, "key", "left").fillna({"threshold": 0})),
        seed,
    )


def _key_and_hash(seed: int) -> dict[str, Column]:
    """Return a null-safe join ``key`` (the source wrapped in a struct) and the ``hash`` that sets sampling order."""
    row_hash = F.xxhash64(F.lit(seed), "row.doc_id", text_key("row.text"))
    return {
        "key": F.struct("row.source"),
        "hash": F.shiftrightunsigned(row_hash, 64 - _HASH_BITS),
    }


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(volume)
            - F.sum(F.when(is_capped, F.col("source_size")).otherwise(0))
            * float(max_epochs),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = remaining_budget / uncapped_weight


def _compute_hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source with a ``budget``, find the hash threshold whose cumulative size is closest to that budget."""
    bucket_window = Window.partitionBy("key").orderBy("bucket")
    is_resolved = F.col("lowest") == F.col("highest")
    include_boundary = 2 * F.col("budget") >= F.col("size")
    boundaries = budgets.withColumn("boundary", F.lit(0).cast("bigint"))
    thresholds = []
    for remaining_bits in range(_HASH_BITS, 0, -_BITS_PER_HISTOGRAM):
        histogram = (
            sizes.withColumn("boundary", F.shiftright("hash", remaining_bits))
            .join(boundaries, ["key", "boundary"])
            .groupBy(
                "key",
                "budget",
                F.shiftright("hash", remaining_bits - _BITS_PER_HISTOGRAM).alias(
                    "bucket"
                ),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("hash").alias("lowest"),
                F.max("hash").alias("highest"),
            )
            .withColumn(
                "budget",
                F.col("budget") - (F.sum("size").over(bucket_window) - F.col("size")),
            )
        )
        boundary_buckets, metrics = materialize_with_metrics(
            histogram.filter(
                (F.col("budget") > 0) & (F.col("budget") <= F.col("size"))
            ),
            open=F.count_if(~is_resolved),
        )
        threshold = F.col("lowest") + include_boundary.cast("int")
        thresholds.append(
            boundary_buckets.filter(is_resolved).select(
                "key", threshold.alias("threshold")
            )
        )
        if not metrics["open"]:
            break
        boundaries = boundary_buckets.filter(~is_resolved).select(
            "key", "budget", F.col("bucket").alias("boundary")
        )
    return union_all(thresholds)
