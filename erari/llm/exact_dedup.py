"""Exact deduplication with an extendible hash index, using only DataFrame operations.

A text's *key* is its 64-bit hash. The *directory* maps the leading bits of a key to a bucket, and is
doubled while any bucket is over capacity. Each task owns a range of buckets. Distinct texts that share
a key are chained and compared byte for byte, so a hash collision never merges two texts.

Splitting a bucket cannot separate duplicates of one text. A bucket skewed by duplicates gets overflow
*pages*, which are assigned to different tasks, and only one copy per page is compared again. The
directory and the index are materialized on shared storage.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from erari.llm.frames import releasing_shuffles, text_key, text_or_empty, wrap_in_struct
from erari.operators.reshape import prepare_for_skew_join
from erari.session import get_shuffle_partitions
from erari.workspace import materialize, materialize_with_metrics

# Per-row overhead added to the text size, so that empty texts also count toward a bucket's load.
_ROW_BYTES = 100
_BUCKETS_PER_TASK = 4
# Cap each key's load at this fraction of bucket capacity when deciding whether a split would help.
_MAX_KEY_SHARE = 0.25
# The initial depth assumes a uniform load. Buckets still over capacity after this many doublings get overflow pages.
_MAX_DOUBLINGS = 3
# A slot holds three numbers, so a directory of this depth takes 32 MB. Deeper directories use a shuffle join.
_MAX_BROADCAST_DEPTH = 20


@dataclass(frozen=True)
class HashDirectory:
    """Extendible hash directory. ``slots`` has one ``(slot, local_depth, pages)`` row per ``depth``-bit key prefix."""

    slots: DataFrame
    depth: int
    tasks: int


def find_exact_duplicates(
    documents: DataFrame, task_bytes: int = 64 << 20, key: Column | None = None
) -> DataFrame:
    """Assign each ``(doc_id, text)`` row to its group of exact duplicates.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``, ``text_sha256``
    and ``text_key``. Null text is treated as empty, and a null id sorts first. Duplicate rows are all
    counted, and exactly one row per group is kept. Texts are compared in full, regardless of length.
    Other columns are ignored, and empty input returns no rows.

    Each task processes about ``task_bytes`` of text. ``key`` overrides the hash with any non-null bigint
    function of ``text``; it does not affect the result.
    """
    entries = documents.select("doc_id", text_or_empty().alias("text"))
    entries = entries.withColumn("key", text_key() if key is None else key)
    with releasing_shuffles(documents.sparkSession):
        index = materialize(
            _build_chained_index(
                _partition_by_bucket(entries, build_directory(entries, task_bytes))
            )
        )
    has_overflow = F.col("pages") > 1
    on_keep_page = F.col("page") == F.col("keep_page")
    return (
        index.filter(~has_overflow)
        .drop("text")
        .withColumn("keep_page", F.col("page"))
        .unionByName(_merge_overflow_pages(index.filter(has_overflow)))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (
                F.col("is_head")
                & on_keep_page
                & F.col("doc_id").eqNullSafe(F.col("keep_id"))
            ).alias("kept"),
            "text_sha256",
            "text_key",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, task_bytes: int = 64 << 20
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns.

    The other columns break ties between rows with the same id and text. Each row is shuffled once, together
    with its text; only the deduplicated rows of overflow pages are shuffled again.
    """

    def deduplicate(df: DataFrame, *partition_cols: str) -> DataFrame:
        chain_window = Window.partitionBy(*partition_cols, "key").orderBy(
            "text", F.desc("doc_id"), F.to_json("rest")
        )
        return df.withColumn("is_head", _is_first_of_text(chain_window)).filter(
            "is_head"
        )

    # Blank out the text in the payload, preserving nulls so that the original value can be restored.
    payload = F.col("row").withField("text", F.substring("row.text", 1, 0))
    entries = wrap_in_struct(documents).select(
        "row.doc_id", text_or_empty("row.text").alias("text"), payload.alias("rest")
    )
    entries = entries.withColumn("key", text_key())
    with releasing_shuffles(documents.sparkSession):
        page_heads = deduplicate(
            _partition_by_bucket(entries, build_directory(entries, task_bytes)),
            "owner",
            "page",
        )
    has_overflow = F.col("pages") > 1
    deduplicated = page_heads.filter(~has_overflow).union(
        deduplicate(page_heads.filter(has_overflow))
    )
    return deduplicated.select(
        F.col("rest").withField("text", F.concat("rest.text", "text")).alias("row")
    ).select("row.*")


def build_directory(entries: DataFrame, task_bytes: int) -> HashDirectory:
    """Build the directory for ``(key, text)`` rows, doubling it until no bucket is overfull or the depth limit is reached."""
    key_loads, corpus_metrics = materialize_with_metrics(
        entries.groupBy("key").agg(
            F.sum(F.octet_length("text").cast("bigint") + _ROW_BYTES).alias("load")
        ),
        load=F.sum("load"),
    )
    total_bytes = corpus_metrics["load"] or 1
    num_tasks = max(
        get_shuffle_partitions(entries.sparkSession),
        math.ceil(total_bytes / task_bytes),
    )
    capacity = total_bytes / (num_tasks * _BUCKETS_PER_TASK)
    initial_depth = depth = math.ceil(math.log2(num_tasks * _BUCKETS_PER_TASK))
    slots = entries.sparkSession.range(2**depth).select(
        F.col("id").alias("slot"),
        F.lit(depth).alias("local_depth"),
        F.lit(1).alias("pages"),
    )
    while True:
        slot_loads = key_loads.groupBy(_directory_slot(depth).alias("slot")).agg(
            F.ceil(F.sum("load") / capacity).alias("pages_needed"),
            (
                F.sum(F.least("load", F.lit(int(capacity * _MAX_KEY_SHARE)))) > capacity
            ).alias("overfull"),
        )
        # Only buckets created at the current depth can be overfull, and each of them has exactly one slot.
        join_condition = (slots.slot == slot_loads.slot) & (slots.local_depth == depth)
        sized_slots = slots.join(slot_loads, join_condition, "left").select(
            slots.slot,
            "local_depth",
            F.coalesce("pages_needed", "pages").alias("pages"),
            F.coalesce("overfull", F.lit(False)).alias("overfull"),
        )
        slots, bucket_metrics = materialize_with_metrics(
            sized_slots, overfull=F.count_if("overfull")
        )
        if not bucket_metrics["overfull"] or depth == initial_depth + _MAX_DOUBLINGS:
            return HashDirectory(slots.drop("overfull"), depth, num_tasks)
        slots, depth = _double_directory(slots), depth + 1


def _directory_slot(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth)


def _double_directory(slots: DataFrame) -> DataFrame:
    """Split every slot in two. Overfull buckets are split as well; other slot pairs continue to share a bucket."""
    return slots.select(
        F.explode(F.array(2 * F.col("slot"), 2 * F.col("slot") + 1)).alias("slot"),
        (F.col("local_depth") + F.col("overfull").cast("int")).alias("local_depth"),
        F.when(F.col("overfull"), 1).otherwise(F.col("pages")).alias("pages"),
    )


def _partition_by_bucket(entries: DataFrame, directory: HashDirectory) -> DataFrame:
    """Repartition rows by their bucket's key range, assigning overflow pages to the subsequent partitions.

    The page acts as a salt derived from the row's id and source partition, so duplicates with the same or a
    null id are spread out too. It does not depend on row order, so task retries produce the same assignment.
    """
    slots = (
        F.broadcast(directory.slots)
        if directory.depth <= _MAX_BROADCAST_DEPTH
        else prepare_for_skew_join(directory.slots)
    )
    slots_per_bucket = F.pow(2, directory.depth - F.col("local_depth")).cast("bigint")
    range_start = (
        F.col("slot") - F.col("slot") % slots_per_bucket
    ) / 2**directory.depth
    return (
        entries.withColumns(
            {"slot": _directory_slot(directory.depth), "origin": F.spark_partition_id()}
        )
        .join(slots, "slot")
        .withColumn(
            "page",
            F.pmod(
                F.xxhash64("doc_id") % F.col("pages") + F.col("origin"), F.col("pages")
            ),
        )
        .drop("origin")
        .withColumn(
            "owner",
            (
                (F.floor(range_start * directory.tasks) + F.col("page"))
                % directory.tasks
            ).cast("int"),
        )
        .repartitionById(directory.tasks, "owner")
    )


def _is_first_of_text(chain_window: WindowSpec) -> Column:
    return ~F.lag("text").over(chain_window).eqNullSafe(F.col("text"))


def _build_chained_index(entries: DataFrame) -> DataFrame:
    """Build the index. ``link`` numbers the distinct texts per key and page, and ``is_head`` flags one row for each."""
    chain_window = Window.partitionBy("owner", "key", "page").orderBy(
        "text", F.desc("doc_id")
    )
    group_window = Window.partitionBy("owner", "key", "page", "link")
    return (
        entries.withColumn("is_head", _is_first_of_text(chain_window))
        .withColumn(
            "link",
            F.count_if("is_head").over(
                chain_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "text_sha256": F.sha2("text", 256),
                "text_key": text_key(),
                "text": F.when(F.col("is_head") & (F.col("pages") > 1), F.col("text")),
            }
        )
        .withColumns(
            {
                "keep_id": F.max("doc_id").over(group_window),
                "group_size": F.count("*").over(group_window),
            }
        )
        .drop("owner", "slot", "local_depth")
    )


def _merge_overflow_pages(index: DataFrame) -> DataFrame:
    """Aggregate ``keep_id`` and ``group_size`` across overflow pages, and add ``keep_page``, the page of the kept row."""
    join_keys = ["key", "page", "link"]
    heads = index.filter("is_head")
    canonical = F.max(F.struct("keep_id", F.col("page").alias("keep_page"))).alias(
        "keeper"
    )
    groups = prepare_for_skew_join(
        heads.groupBy("key", "text").agg(
            canonical, F.sum("group_size").alias("group_size")
        )
    )
    group_stats = (
        heads.select(*join_keys, "text")
        .join(groups, ["key", "text"])
        .select(*join_keys, "keeper.*", "group_size")
    )
    return index.drop("keep_id", "group_size", "text").join(group_stats, join_keys)
