"""Weighted voting classifier for many classes and an open vocabulary.

Each feature votes only for its most frequent label, so scoring joins each input feature to at
most one row, regardless of how common the feature is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pseudocounts that prevent overconfidence for a feature seen once or a sample with a single weak vote.
_SMOOTHING_COUNT = 1.0
_ABSTAIN_WEIGHT = 0.1


def fit_feature_votes(training_df: DataFrame) -> DataFrame:
    """Return each feature's most frequent ``label`` and smoothed precision (``weight``) from ``(feature, label)`` rows."""
    return (
        training_df.groupBy("feature", "label")
        .agg(F.count("*").alias("examples"))
        .groupBy("feature")
        .agg(
            F.min_by("label", F.struct(-F.col("examples"), "label")).alias("label"),
            (F.max("examples") / (F.sum("examples") + _SMOOTHING_COUNT)).alias(
                "weight"
            ),
        )
    )


def predict_labels(
    features_df: DataFrame, votes: DataFrame, id_column: str
) -> DataFrame:
    """Predict each sample's ``label`` and vote share (``confidence``) from ``(id_column, feature, emphasis)`` rows.

    Samples with no known features are omitted. Votes are summed as decimals so that identical
    samples get identical results regardless of summation order.
    """
    return (
        features_df.join(votes, "feature")
        .repartition(id_column)
        .groupBy(id_column, "label")
        .agg(
            F.sum((F.col("weight") * F.col("emphasis")).cast("decimal(8,6)")).alias(
                "votes"
            )
        )
        .groupBy(id_column)
        .agg(
            F.min_by("label", F.struct(-F.col("votes"), "label")).alias("label"),
            (
                F.max("votes").cast("double")
                / (F.sum("votes").cast("double") + _ABSTAIN_WEIGHT)
            ).alias("confidence"),
        )
    )
