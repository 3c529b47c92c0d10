"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erari.workspace import materialize_with_metrics

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def text_key(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with the same ``doc_id``. The hash alone does not uniquely identify a text."""
    return F.xxhash64(text_or_empty(text))


def wrap_in_struct(df: DataFrame) -> DataFrame:
    """Wrap all columns in a ``row`` struct so that temporary columns cannot collide with the caller's."""
    return df.select(F.struct("*").alias("row"))


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` to the rows kept by ``decisions``, which has one ``(doc_id, text_key, kept)`` row per input row.

    Only keys with a dropped row are joined, so the text is not shuffled when there are few such keys,
    and is shuffled once otherwise. If only one of several rows with the same id and text is kept, the
    other columns break the tie so that reruns are deterministic. The join is null-safe.
    """
    has_kept_row = F.col("staying") > 0
    keys_with_drops, metrics = materialize_with_metrics(
        decisions.groupBy(F.struct("doc_id", "text_key").alias("key"))
        .agg(F.count_if("kept").alias("staying"), F.count("*").alias("rows"))
        .filter(F.col("staying") < F.col("rows")),
        repeated=F.count_if(has_kept_row),
    )
    keyed = wrap_in_struct(documents).withColumn(
        "key", F.struct("row.doc_id", text_key("row.text").alias("text_key"))
    )
    kept = keyed.join(keys_with_drops, "key", "left_anti").select("row")
    if metrics["repeated"]:
        first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias(
            "row"
        )
        kept = kept.union(
            keyed.join(keys_with_drops.filter(has_kept_row), "key", "left_semi")
            .groupBy("key")
            .agg(first_row)
            .select("row")
        )
    return kept.select("row.*")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB unless already configured. The arrays built in Python are much larger than the input text."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result.

    The result is stored in the worker's copy of a broadcast variable until that worker runs a task from
    another stage. Use this for caching only: the state is lost if the worker is replaced.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up a query's shuffle files as soon as its output is written, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # When contexts overlap, only the one that enabled cleanup restores the setting.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
