"""Toxicity scoring with two Kneser-Ney models, one trained on toxic documents and one on ordinary ones.

A document's *margin* is the difference of its two log-likelihoods, divided by its token count. Most
of a toxic document is ordinary text, so the toxic likelihood interpolates the toxic model with the
ordinary one. This prevents language and topic differences between the two training sets from
outweighing the few toxic expressions, while still letting every token contribute.

Logistic calibration maps the margin to a score, accounting for the higher variance of short texts.
In-sample margins are overconfident, so the calibration is fitted on out-of-fold margins from
two-fold cross-validation.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.llm import arrays
from erari.llm.frames import limit_arrow_batches, releasing_shuffles
from erari.llm.kneser_ney import CLASSES, ClassModels, extract_distinct_bigrams
from erari.llm.words import build_shingle_sets
from erari.operators.reshape import union_all
from erari.workspace import run_concurrently, materialize

TOXIC_SHARE = 0.01

_FOLDS = (0, 1)
_FAMILY_NGRAM = 4
# Margin scale for a one-token text; larger margins have a diminishing effect on the score.
_CLEAR_MARGIN = 0.2
# Upper bound on the effective token count, since ordinary texts vary by more than sampling noise.
_TOKEN_SATURATION = 1000
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and a logistic calibration centered on ``usual_margin``, the median ordinary margin."""

    models: ClassModels
    usual_margin: float
    slope: float
    intercept: float

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``n_tokens``, ``ordinary_log_likelihood`` and ``toxic_log_likelihood`` columns.

        Existing columns with these names are replaced. Only ``text`` is read, without truncation.
        Null or empty text has no tokens and gets the baseline score of an ordinary text. Duplicate
        rows are each scored, and an empty input returns an empty DataFrame.
        """
        feature = F.asinh(
            _normalize_margin(
                _log_likelihood_margin() - self.usual_margin, F.col("n_tokens")
            )
        )
        score = 1 / (1 + F.exp(-(self.slope * feature + self.intercept)))
        return self.models.with_log_likelihoods(documents, TOXIC_SHARE).withColumn(
            "score", score
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 5000
) -> ToxicityModel:
    """Fit a toxicity model on ``(doc_id, text)`` documents and ``(doc_id, toxic)`` labels of 0 or 1.

    At most ``max_examples`` documents per class are sampled by a hash of their ids. This is the
    only size limit: texts are not truncated.

    Null ids, null labels and extra columns are ignored. An id with conflicting labels is toxic, and
    an id with multiple texts uses the lexicographically greatest. Exact duplicates and most
    near-duplicates form one family, which is counted once per bigram. Families are split into two
    folds. If either fold is missing a class, as with empty inputs, every text gets the same score:
    the fraction of toxic examples.
    """
    spark = documents.sparkSession
    limit_arrow_batches(spark)

    def fit_models(*folds: int) -> ClassModels:
        class_counts = (
            sum(F.col(f"{class_name}_{fold}") for fold in folds).alias(class_name)
            for class_name in CLASSES
        )
        return ClassModels.of(bigram_counts.select("history", "token", *class_counts))

    def compute_holdout_margins(fold: int) -> pa.Table:
        scored = fit_models(1 - fold).with_log_likelihoods(
            examples.filter(_assign_fold() == fold), TOXIC_SHARE
        )
        return scored.select(
            _log_likelihood_margin().alias("margin"), "n_tokens", "toxic"
        ).toArrow()

    count_exprs = (
        F.count_if(
            (F.col("toxic") == (class_name == "toxic")) & (_assign_fold() == fold)
        ).alias(f"{class_name}_{fold}")
        for class_name in CLASSES
        for fold in _FOLDS
    )
    with releasing_shuffles(spark):
        examples = materialize(
            _sample_examples(documents, labels, max_examples).withColumn(
                "family", _compute_minhash("text")
            )
        )
        bigram_counts = materialize(
            extract_distinct_bigrams(examples)
            .groupBy("history", "token")
            .agg(*count_exprs)
        )
        models, *fold_margins = run_concurrently(
            spark,
            partial(fit_models, *_FOLDS),
            *(partial(compute_holdout_margins, f) for f in _FOLDS),
        )
    return ToxicityModel(models, *_fit_calibration(fold_margins))


def _log_likelihood_margin() -> Column:
    return (
        F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    ) / F.greatest("n_tokens", F.lit(1))


def _normalize_margin[Numbers: (Column, np.ndarray)](
    margin: Numbers, n_tokens: Numbers
) -> Numbers:
    return (
        margin * (n_tokens / (1 + n_tokens / _TOKEN_SATURATION)) ** 0.5 / _CLEAR_MARGIN
    )


def _assign_fold() -> Column:
    return F.pmod("family", F.lit(len(_FOLDS)))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    deduplicated_labels = (
        labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    sampled_labels = union_all(
        deduplicated_labels.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for is_toxic in (False, True)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(F.make_valid_utf8("text")).alias("text"))
    )


def _compute_minhash(text: Column | str) -> Column:
    """Return the minimum shingle hash, shared by duplicates and most near-duplicates, or 0 for text with no words."""

    @F.arrow_udf("bigint")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        shingles, sizes = build_shingle_sets(texts, _FAMILY_NGRAM)
        return pa.array(
            np.append(shingles.view(np.int64), 0)[arrays.lengths_to_offsets(sizes)[:-1]]
            * (sizes > 0)
        )

    return min_shingle_hash(text)


def _fit_calibration(fold_margins: list[pa.Table]) -> tuple[float, float, float]:
    """Return the baseline margin, slope and intercept fitted on the out-of-fold margins."""
    rows = arrays.sort_table(
        pa.concat_tables(fold_margins), "margin", "n_tokens", "toxic"
    )
    margins, n_tokens, is_toxic = (column.to_numpy() for column in rows.columns)
    if all(
        len(fold_table["toxic"].unique()) == len(CLASSES) for fold_table in fold_margins
    ):
        baseline_margin = float(np.median(margins[~is_toxic]))
        slope, intercept = _fit_logistic(
            np.arcsinh(_normalize_margin(margins - baseline_margin, n_tokens)), is_toxic
        )
        if slope > 0:
            return baseline_margin, slope, intercept
    return 0.0, *_fit_logistic(np.zeros(len(is_toxic)), is_toxic)


def _fit_logistic(feature: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept with damped Newton steps. A small L2 penalty keeps them finite for separable classes."""
    design_matrix = np.column_stack([feature, np.ones(len(feature))])
    signs = np.where(is_toxic, 1.0, -1.0)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signs * (design_matrix @ weights)).sum()
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(2)
    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, signs * (design_matrix @ weights)))
        hessian = design_matrix.T * (
            error_probs * (1 - error_probs)
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (signs * error_probs) - _RIDGE_PENALTY * weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-9:
            break
        weights = next_weights
    return float(weights[0]), float(weights[1])
