"""Find the top collocations per language using best-first branch and bound.

If a phrase occurs ``a`` times among ``n`` words and splits into two parts that occur ``l`` and ``r``
times, its lift (observed over expected frequency) is ``a n / (l r)``. Its score is the minimum lift over
all splits, scaled by 1000. The right part occurs at least as often as the phrase, so the score is at most
``1000 n / l`` for the count ``l`` of any prefix, and the first word gives the tightest such upper bound.

The *frontier* starts with the frequent words, which are expanded in batches (*waves*), highest bounds
first. A wave extends its words into phrases one word at a time while they meet the minimum count. This
gives the score of each phrase's last split, a much tighter bound, with which it enters the frontier. Only
the phrases with the highest bounds are then counted by their text and scored exactly.

Once a language has enough scored phrases, the lowest retained score is its pruning threshold. Words and
phrases whose bound is below it are pruned, while those whose bound equals it are kept so that ties resolve
correctly. The search thus avoids expanding the most common words, which start most phrases in a corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.numbers import zero_if_null
from erari.llm.frames import releasing_shuffles
from erari.llm.language_id import UNDETERMINED
from erari.llm.phrase_counts import Sieve, WordBlocks, hash_phrase, derive_prefix_key
from erari.llm.ranking import top_n_per_group
from erari.operators.ordered import compute_distribution
from erari.operators.reshape import prepare_for_skew_join, union_all
from erari.workspace import materialize, materialize_with_metrics

_PHRASE_KEY = ["lang", "phrase"]
_RESULT_SCHEMA = "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"
# Score more candidates than requested, since some score below their bounds or are subsumed by a longer phrase.
_CANDIDATES_PER_RANK = 1.25


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for finding the ``top`` phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    A language's first wave covers about ``first_wave`` word occurrences, and each later wave multiplies
    the cumulative coverage by ``wave_growth``. These two settings affect performance only, not the result.
    """

    top: int = 2000
    min_count: int = 100
    max_words: int = 5
    first_wave: int = 4_000_000
    wave_growth: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.top, self.min_count, self.first_wave) < 1
            or min(self.max_words, self.wave_growth) < 2
        ):
            raise ValueError(
                "Counts must be positive, and max_words and wave_growth at least 2."
            )


def find_top_collocations(
    documents: DataFrame, search: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the highest-scoring phrases per language from the full text of ``(text, lang)`` rows.

    Output columns are ``lang``, ``rank`` (1-based), ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of its parts at the first lowest-scoring split, the language's total word count ``n``, and ``score``.
    Ties are broken by descending frequency, then by byte order.

    Only A to Z are lowercased. Words are delimited by spaces and tabs, and phrases never cross a line
    break or any of ``.,;:!?``. Overlapping occurrences are all counted. A phrase that occurs only within
    one longer phrase of at most ``max_words`` words is excluded.

    Null text is treated as empty and a null ``lang`` as ``und``. Duplicate rows are all counted, and other
    columns are ignored. A language or input with no frequent phrases produces no rows.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNDETERMINED))
    top_phrases = empty_result = spark.createDataFrame([], _RESULT_SCHEMA).limit(0)
    with releasing_shuffles(spark):
        corpus = WordBlocks.of(
            documents.select(
                lang.alias("lang"), F.make_valid_utf8("text").alias("text")
            )
        )
        totals = materialize(corpus.totals())
        words = materialize(
            corpus.word_counts().filter(F.col("count") >= search.min_count)
        )
        frontier, max_candidates = _assign_waves(words, totals, search), math.ceil(
            _CANDIDATES_PER_RANK * search.top
        )
        while True:
            frontier, state = materialize_with_metrics(
                _prune_frontier(frontier, top_phrases, search),
                wave=F.min("wave"),
                shelves=F.collect_set(_language_bucket()),
            )
            if not state["shelves"]:
                return top_phrases.to(empty_result.schema)
            wave, active_corpus = F.col("wave"), corpus.where(
                _language_bucket().isin(list(state["shelves"]))
            )
            phrases = frontier.filter(wave.isNull())
            if state["wave"] is None:
                max_candidates *= search.wave_growth
            else:
                wave_words = frontier.filter(wave == state["wave"])
                phrases = union_all(
                    [phrases, *_grown(wave_words, words, active_corpus, search)]
                )
            candidates, metrics = materialize_with_metrics(
                _select_candidates(phrases, top_phrases, max_candidates),
                phrases=F.count("*"),
            )
            if metrics["phrases"]:
                scored = _scored(
                    candidates, metrics["phrases"], words, active_corpus, search
                )
                merged = union_all([top_phrases.drop("rank"), scored])
                top_phrases = materialize(
                    top_n_per_group(
                        merged,
                        ["lang"],
                        [F.desc("score"), F.desc("a")],
                        "phrase",
                        search.top,
                    )
                )
            unscored = phrases.join(candidates, _PHRASE_KEY, "left_anti")
            frontier = frontier.filter(wave > F.lit(state["wave"])).unionByName(
                unscored
            )


def compute_split_score(
    phrase_count: Column, left_count: Column, right_count: Column, words: Column
) -> Column:
    """Compute ``floor(1000 * phrase_count * words / (left_count * right_count))``, exact for counts of up to 17 digits."""
    phrase_count = phrase_count.cast("decimal(38)")
    left_count = left_count.cast("decimal(38)")
    return F.call_function("div", 1000 * phrase_count * words, left_count * right_count)


def _language_bucket() -> Column:
    """Hash ``lang`` into one of 64 buckets. Scans skip buckets in which every language's search has finished."""
    return F.pmod(F.xxhash64("lang"), F.lit(64))


def _assign_waves(
    words: DataFrame, totals: DataFrame, search: CollocationConfig
) -> DataFrame:
    """Add each word's ``wave`` and the upper ``bound`` on scores of phrases starting with it. Equal bounds share a wave."""
    growth_steps = F.log(
        float(search.wave_growth),
        F.greatest(F.col("sum_below"), F.lit(1)) / search.first_wave,
    )
    count = F.col("count")
    waves_by_count = (
        compute_distribution(words, ["lang"], "count")
        .join(totals, "lang")
        .select(
            "lang",
            "n",
            count,
            compute_split_score(count, count, count, F.col("n")).alias("bound"),
            F.greatest(F.floor(growth_steps) + 1, F.lit(0)).alias("wave"),
        )
    )
    return words.join(prepare_for_skew_join(waves_by_count), ["lang", "count"])


def _prune_frontier(
    frontier: DataFrame, top_phrases: DataFrame, search: CollocationConfig
) -> DataFrame:
    thresholds = top_phrases.filter(F.col("rank") == search.top).select("lang", "score")
    return (
        frontier.join(thresholds, "lang", "left")
        .filter(F.col("bound") >= zero_if_null("score"))
        .drop("score")
    )


def _grown(
    first_words: DataFrame,
    words: DataFrame,
    corpus: WordBlocks,
    search: CollocationConfig,
) -> list[DataFrame]:
    """Expand ``first_words`` into frequent phrases with their upper bounds, returning one DataFrame per phrase length.

    Counts are aggregated on 64-bit keys to keep shuffles small. The text of a frequent phrase is then
    rebuilt from its prefix and its last word, both of which must also be frequent.
    """
    word_key = hash_phrase("lang", F.array("phrase"))
    last_words = words.select(word_key, "phrase", "count").toDF(
        "word", "last_word", "r"
    )
    levels = [first_words.withColumns({"key": word_key, "first_bound": F.col("bound")})]
    num_keys = first_words.count()
    while len(levels) < search.max_words:
        prefixes = levels[-1].select(
            *_PHRASE_KEY,
            "n",
            "first_bound",
            derive_prefix_key("key").alias("stem"),
            "count",
        )
        with Sieve.of(union_all(levels), num_keys) as key_filter:
            extensions = (
                corpus.extension_counts(key_filter, len(levels) + 1)
                .filter(F.col("count") >= search.min_count)
                .join(prefixes.withColumnRenamed("count", "l"), "stem")
                .join(last_words, "word")
                .select(
                    "lang",
                    F.concat_ws(" ", "phrase", "last_word").alias("phrase"),
                    "count",
                    "n",
                    F.least(
                        "first_bound",
                        compute_split_score(*map(F.col, ["count", *"lrn"])),
                    ).alias("bound"),
                    "first_bound",
                    F.col("stem").bitwiseXOR(F.col("word")).alias("key"),
                )
            )
            extensions, metrics = materialize_with_metrics(
                extensions, phrases=F.count("*")
            )
        if not metrics["phrases"]:
            break
        levels.append(extensions)
        num_keys += metrics["phrases"]
    return [level.drop("key", "first_bound") for level in levels[1:]]


def _select_candidates(
    phrases: DataFrame, top_phrases: DataFrame, places: int
) -> DataFrame:
    """Return the unscored phrases whose upper bounds would rank within the top ``places`` of their language."""
    merged = union_all(
        [
            phrases.withColumn("is_new", F.lit(True)),
            top_phrases.select(*_PHRASE_KEY, F.col("score").alias("bound")),
        ]
    )
    return (
        top_n_per_group(merged, ["lang"], [F.desc("bound")], "phrase", places)
        .filter("is_new")
        .select(*_PHRASE_KEY, "n")
    )


def _scored(
    phrases: DataFrame,
    count: int,
    words: DataFrame,
    corpus: WordBlocks,
    search: CollocationConfig,
) -> DataFrame:
    """Score each phrase by its lowest-scoring split, dropping phrases subsumed by a longer one.

    ``count`` is the number of rows in ``phrases``. A single scan counts the phrases and all their subphrases by exact text.
    """
    length = F.size("words")
    split_pos = F.col("cut")
    start = F.col("start")
    phrases = phrases.withColumn("words", F.split("phrase", " "))
    subphrase_keys = (
        phrases.withColumn("start", F.explode(F.sequence(F.lit(1), length)))
        .withColumn("end", F.explode(F.sequence(start, length)))
        .select(
            hash_phrase(
                "lang", F.slice("words", start, F.col("end") - start + 1)
            ).alias("key")
        )
    )
    with Sieve.of(
        subphrase_keys, count * math.comb(search.max_words + 1, 2)
    ) as key_filter:
        phrase_counts = materialize(
            corpus.phrase_counts(key_filter, search.max_words).filter(
                F.col("count") >= search.min_count
            )
        )
    ngram_counts = words.unionByName(phrase_counts.drop("is_bound")).select(
        *_PHRASE_KEY, "count"
    )
    score = compute_split_score(*map(F.col, "alrn"))
    return (
        phrases.join(phrase_counts.withColumnRenamed("count", "a"), _PHRASE_KEY)
        .filter(~F.col("is_bound") | (length == search.max_words))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
        .withColumn("left", F.array_join(F.slice("words", 1, split_pos), " "))
        .withColumn("right", F.array_join(F.slice("words", split_pos + 1, length), " "))
        .join(ngram_counts.toDF("lang", "left", "l"), ["lang", "left"])
        .join(ngram_counts.toDF("lang", "right", "r"), ["lang", "right"])
        .groupBy(*_PHRASE_KEY, "a", "n")
        .agg(
            F.min(F.struct(score.alias("score"), split_pos, "l", "r")).alias("weakest")
        )
        .select(*_PHRASE_KEY, "a", "n", "weakest.score", "weakest.l", "weakest.r")
    )
