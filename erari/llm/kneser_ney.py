"""Two interpolated Kneser-Ney bigram models, one per class, with a shared lowest-order backoff distribution.

Each word is split into two *tokens*, a stem and a suffix, so that rare forms share statistics with other
forms of the same stem. The vocabulary includes every training token. Probabilities interpolate three levels:

1. The class's bigram count, minus a discount.
2. The discounted mass is distributed by the class's *continuation count*: the number of distinct
   tokens that precede this token. That count is also discounted.
3. The remaining mass is distributed by counts shared across classes: the number of classes that
   contain the token, or one for an out-of-vocabulary token.

A bigram is counted once per example family that contains it, and the discount is 2. Bigrams seen in
at most two families, which make up most of any corpus, therefore rely entirely on the backoff.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.llm import arrays
from erari.llm.frames import limit_arrow_batches, wrap_in_struct
from erari.llm.words import WHITE_SPACE, TokenizedTexts, split_words
from erari.operators.reshape import union_all
from erari.workspace import materialize, materialize_with_metrics

CLASSES = ("ordinary", "toxic")
STEM_LETTERS = 4
BIGRAM_DISCOUNT, CONTINUATION_DISCOUNT = 2, 0.75
SEPARATORS = WHITE_SPACE + string.punctuation.encode()
WORD_STRIP_CHARS = "¡¿«»‘’“”„…"

# Start-of-text marker, used as the history of the first token.
_START_TOKEN = 0
_LIKELIHOOD_COLUMN_TYPES = {
    "n_tokens": "bigint",
    "ordinary_log_likelihood": "double",
    "toxic_log_likelihood": "double",
}
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class ClassModels:
    """Counts for both models, stored as DataFrames with tokens represented by 64-bit hashes.

    For each class, ``tokens`` holds a token's continuation count (``continuations_*``) and, as a history, its
    total bigram count (``total_*``) and discounted mass (``freed_*``). ``bigrams`` holds the counts that exceed
    the discount; the rest rely entirely on the backoff. ``sums`` holds per-class totals over all tokens.
    """

    tokens: DataFrame
    bigrams: DataFrame
    sums: dict[str, int]

    @classmethod
    def of(cls, counts: DataFrame) -> "ClassModels":
        """Build the models from distinct ``(history, token)`` rows with a count column for each of ``CLASSES``."""
        counts = counts.filter(F.greatest(*CLASSES) > 0)
        continuation_counts = counts.select(
            "token",
            *(
                F.least(label, F.lit(1)).alias(f"continuations_{label}")
                for label in CLASSES
            ),
        )
        history_counts = counts.select(
            F.col("history").alias("token"),
            *(F.col(label).alias(f"total_{label}") for label in CLASSES),
            *(
                F.least(label, F.lit(BIGRAM_DISCOUNT)).alias(f"freed_{label}")
                for label in CLASSES
            ),
        )
        token_counts = union_all([continuation_counts, history_counts]).fillna(0)
        tokens, token_metrics = materialize_with_metrics(
            token_counts.groupBy("token").agg(
                *(F.sum(name).alias(name) for name in token_counts.columns[1:])
            ),
            **{
                f"continuations_{label}": F.sum(f"continuations_{label}")
                for label in CLASSES
            },
            **{
                f"types_{label}": F.count_if(F.col(f"continuations_{label}") > 0)
                for label in CLASSES
            },
        )
        bigrams, bigram_metrics = materialize_with_metrics(
            counts.filter(F.greatest(*CLASSES) > BIGRAM_DISCOUNT), bigrams=F.count("*")
        )
        return cls(
            tokens,
            bigrams,
            {
                name: value or 0
                for name, value in (token_metrics | bigram_metrics).items()
            },
        )

    def with_log_likelihoods(
        self, df: DataFrame, toxic_weight: float, entries_per_pass: int = 1 << 20
    ) -> DataFrame:
        """Add ``n_tokens``, ``ordinary_log_likelihood`` and ``toxic_log_likelihood`` for each full ``text`` (0 if null).

        The toxic likelihood is a per-token mixture of the toxic model, weighted by ``toxic_weight``,
        and the ordinary model.

        About ``entries_per_pass`` tokens and as many bigrams are broadcast at a time. For larger models
        the vocabulary is partitioned, and each pair of partitions requires one pass over the texts.
        """
        limit_arrow_batches(df.sparkSession)
        max_vocab_size = 1 + sum(self.sums[f"types_{label}"] for label in CLASSES)
        num_partitions = math.ceil(
            max(
                max_vocab_size / entries_per_pass,
                math.sqrt(self.sums["bigrams"] / entries_per_pass),
            )
        )
        df = wrap_in_struct(df.drop(*_LIKELIHOOD_COLUMN_TYPES)).withColumns(
            dict.fromkeys(_LIKELIHOOD_COLUMN_TYPES, F.lit(0))
        )
        for pass_index, partition_pair in enumerate(
            product(range(num_partitions), repeat=2)
        ):
            partial_sums = self._summed(
                F.make_valid_utf8("row.text"),
                toxic_weight,
                num_partitions,
                *partition_pair,
            )
            df = (materialize(df) if pass_index else df).withColumn(
                "found", partial_sums
            )
            df = df.withColumns(
                {
                    name: F.col(name) + F.col("found")[name]
                    for name in _LIKELIHOOD_COLUMN_TYPES
                }
            ).drop("found")
        return df.select("row.*", *_LIKELIHOOD_COLUMN_TYPES)

    def _summed(
        self,
        text: Column,
        toxic_weight: float,
        num_partitions: int,
        history_partition: int,
        token_partition: int,
    ) -> Column:
        """Sum the log-likelihoods of a text's bigrams whose history and token fall in the given vocabulary partitions."""

        def get_partition(col_name: str) -> Column:
            return F.pmod(col_name, F.lit(num_partitions))

        tokens = self.tokens.filter(
            get_partition("token").isin(history_partition, token_partition)
        )
        bigrams = self.bigrams.filter(
            (get_partition("history") == history_partition)
            & (get_partition("token") == token_partition)
        )
        tables = _build_lookup_tables(tokens.toArrow(), bigrams.toArrow(), self.sums)
        broadcast_tables = tokens.sparkSession.sparkContext.broadcast(tables)

        def score_slice(texts: pa.Array) -> pa.Array:
            vocabulary, row_indices, histories, tokens = _extract_bigrams(texts)
            in_pass = (vocabulary % num_partitions == history_partition)[histories] & (
                vocabulary % num_partitions == token_partition
            )[tokens]
            p_ordinary, p_toxic = _compute_probabilities(
                broadcast_tables.value, vocabulary, histories[in_pass], tokens[in_pass]
            )
            log_probs = np.log(p_ordinary), np.log(
                toxic_weight * p_toxic + (1 - toxic_weight) * p_ordinary
            )
            sums = [
                np.bincount(row_indices[in_pass], weights, len(texts))
                for weights in (None, *log_probs)
            ]
            return pa.StructArray.from_arrays(
                [sums[0], *np.array(sums[1:], float)], list(_LIKELIHOOD_COLUMN_TYPES)
            )

        @F.arrow_udf(
            ", ".join(
                f"{name} {data_type}"
                for name, data_type in _LIKELIHOOD_COLUMN_TYPES.items()
            )
        )
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    score_slice(text_slice)
                    for text_slice in arrays.iter_text_slices(texts, _SLICE_BYTES)
                ]
            )

        return score_texts(text)


def extract_distinct_bigrams(examples: DataFrame) -> DataFrame:
    """Extract distinct ``(family, toxic, history, token)`` rows from ``(family, toxic, text)`` rows."""

    def explode_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in arrays.iter_text_slices(batch["text"], _SLICE_BYTES):
                vocabulary, row_indices, histories, tokens = _extract_bigrams(texts)
                occurrences = batch.select(["family", "toxic"]).take(
                    offset + row_indices
                )
                yield occurrences.append_column(
                    "history", vocabulary[histories]
                ).append_column("token", vocabulary[tokens])
                offset += len(texts)

    return examples.mapInArrow(
        explode_bigrams, "family bigint, toxic boolean, history bigint, token bigint"
    ).distinct()


def _extract_bigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed vocabulary and, per bigram, its row index and the vocabulary indices of its history and token."""
    words = split_words(texts, SEPARATORS)
    word_forms = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary.view(pa.large_string()), WORD_STRIP_CHARS)
    )
    stems = pc.utf8_slice_codeunits(word_forms, 0, STEM_LETTERS)
    suffixes = pc.utf8_replace_slice(word_forms, 0, STEM_LETTERS, "-")
    encoded = (
        pa.concat_arrays([stems, suffixes]).cast(pa.large_binary()).dictionary_encode()
    )
    token_mask = (pc.utf8_length(word_forms).to_numpy()[:, None] > [0, STEM_LETTERS])[
        words.ids
    ].ravel()
    tokens = (
        encoded.indices.to_numpy()
        .reshape(2, len(word_forms))
        .T[words.ids]
        .ravel()[token_mask]
    )
    row_indices = arrays.lengths_to_row_indices(2 * words.counts)[token_mask]
    vocabulary = (
        TokenizedTexts(
            encoded.dictionary, np.arange(len(encoded.dictionary)), words.counts
        )
        .hashes()
        .view(np.int64)
    )
    histories = np.where(
        arrays.mark_run_starts(row_indices), len(vocabulary), np.roll(tokens, 1)
    )
    return np.append(vocabulary, _START_TOKEN), row_indices, histories, tokens


def _hash_bigrams(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return arrays.mix_hash64(histories.view(np.uint64)) ^ tokens.view(np.uint64)


def _build_lookup_tables(
    tokens: pa.Table, bigrams: pa.Table, sums: dict[str, int]
) -> tuple[np.ndarray, ...]:
    """Build sorted token and bigram keys with per-class statistics. An extra last column holds defaults for unseen keys."""

    def stack_by_class(table: pa.Table, prefix: str = "") -> np.ndarray:
        return np.array(
            [np.append(table[prefix + label].to_numpy(), 0) for label in CLASSES]
        )

    tokens = tokens.sort_by("token")
    continuations, totals, discount_mass = (
        stack_by_class(tokens, f"{name}_")
        for name in ("continuations", "total", "freed")
    )
    num_types, total_continuations = (
        np.array([[sums[f"{name}_{label}"]] for label in CLASSES])
        for name in ("types", "continuations")
    )
    base_probs = np.maximum((continuations > 0).sum(axis=0), 1) / (num_types.sum() + 1)
    smoothed_counts = (
        np.maximum(continuations - CONTINUATION_DISCOUNT, 0)
        + CONTINUATION_DISCOUNT * num_types * base_probs
    )
    backoff = np.where(
        total_continuations > 0,
        smoothed_counts / np.maximum(total_continuations, 1),
        base_probs,
    )
    keys = _hash_bigrams(bigrams["history"].to_numpy(), bigrams["token"].to_numpy())
    order = np.argsort(keys)
    discounted_counts = np.maximum(
        stack_by_class(bigrams.take(order)) - BIGRAM_DISCOUNT, 0
    )
    # If a class has never seen a history, all probability mass goes to the backoff.
    return (
        tokens["token"].to_numpy(),
        backoff,
        np.maximum(totals, 1),
        np.maximum(discount_mass, 1),
        keys[order],
        discounted_counts,
    )


def _compute_probabilities(
    tables: tuple[np.ndarray, ...],
    vocabulary: np.ndarray,
    histories: np.ndarray,
    tokens: np.ndarray,
) -> np.ndarray:
    """Compute P(token | history) for each class. ``histories`` and ``tokens`` are indices into ``vocabulary``."""

    def lookup_indices(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        indices, found = arrays.search_sorted(keys, sorted_keys)
        return np.where(found, indices, len(sorted_keys))

    known_tokens, backoff, totals, discount_mass, known_bigrams, discounted_counts = (
        tables
    )
    bigram_counts = discounted_counts.take(
        lookup_indices(
            _hash_bigrams(vocabulary[histories], vocabulary[tokens]), known_bigrams
        ),
        axis=1,
    )
    indices = lookup_indices(vocabulary, known_tokens)
    histories = indices[histories]
    tokens = indices[tokens]
    return (
        bigram_counts
        + discount_mass.take(histories, axis=1) * backoff.take(tokens, axis=1)
    ) / totals.take(histories, axis=1)
