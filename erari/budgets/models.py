"""Models trained on budget rows. Each job persists its model, scores with the saved model and reports metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.budgets.rows import (
    BUDGET_FILE_KEY,
    EXECUTED,
    EXPENSE,
    PLANNED,
    group_code,
    group_no,
    label_code,
    sum_phase,
    sum_phase_or_zero,
    with_phases,
)
from erari.functions.numbers import sum_money, zero_if_null, ratio
from erari.functions.text import strip, null_if_empty
from erari.operators.effects import fit_effects, with_score
from erari.operators.reshape import with_column_evaluated_once
from erari.operators.votes import fit_feature_votes, predict_labels
from erari.sinks.tables import Table
from erari.sources.inputs import Inputs
from erari.sources.lookups import Pairs
from erari.workspace import materialize

FORECAST_MODEL = Table("budgets/forecast/model")
FORECAST_ERROR = Table("budgets/forecast/error")
CLUSTER_PROFILES = Table("budgets/cluster_profiles")
GROUP_MODEL = Table("budgets/group_suggestions/model")
GROUP_ACCURACY = Table("budgets/group_suggestions/accuracy")

_FORECAST_FACTORS = ((), ("kind", "chapter"), ("organization_id",), ("kind", "code"))
# A factor level with this many observations has its estimated effect shrunk by half.
_SHRINKAGE_PRIOR_COUNT = 20
_MAX_CLUSTERING_ATTEMPTS = 10
# Feature columns for predicting a row's group. Those more closely related to the program get higher weights.
_GROUP_FEATURE_WEIGHTS = {
    "programa": 1.0,
    "subprograma": 1.0,
    "prjnom": 0.5,
    "parclsfun": 0.5,
    "tippartida": 0.05,
}
_BIAS_FEATURE = "any row"


def forecast_execution(inputs: Inputs, output: str, year: int) -> DataFrame:
    """Forecast the executed amount of each economic concept planned for ``year``, training on earlier years.

    The execution rate is modelled with medians, which minimize absolute error and are robust to
    outliers caused by misparsed planned amounts.
    """
    concept_totals = materialize(
        _aggregate_by_concept(inputs.table("budget_rows"), inputs.lookups.categories)
    )
    planned = F.col("planned")
    executed = F.col("executed")

    def estimate_effect(current_score: Column) -> Column:
        shrinkage_factor = F.count("*") / (F.count("*") + _SHRINKAGE_PRIOR_COUNT)
        return (
            F.percentile_approx(ratio(executed, planned) - 1 - current_score, 0.5, 1000)
            * shrinkage_factor
        )

    effects = fit_effects(
        concept_totals.filter(F.col("file_year") < year),
        _FORECAST_FACTORS,
        estimate_effect,
    )
    model = FORECAST_MODEL.at(inputs.spark, output).overwrite(effects)
    forecasts = with_score(
        concept_totals.filter(F.col("file_year") == year), model, _FORECAST_FACTORS
    ).select(
        "organization_id",
        "kind",
        "code",
        "planned",
        "executed",
        (planned.cast("double") * F.greatest(1 + F.col("score"), F.lit(0.0))).alias(
            "forecast"
        ),
    )
    error_metrics = forecasts.agg(
        F.count("*").alias("cases"),
        F.sum(F.abs(F.col("forecast") - executed)).alias("forecast_error"),
        F.sum(F.abs(planned - executed)).cast("double").alias("plan_error"),
    )
    FORECAST_ERROR.at(inputs.spark, output).overwrite(error_metrics)
    return forecasts


def _aggregate_by_concept(rows: DataFrame, categories: Pairs) -> DataFrame:
    """Sum planned and executed amounts for each three-character economic concept with a positive planned total."""
    return (
        with_column_evaluated_once(
            with_phases(rows), "code", label_code("parclseco_3d", categories)
        )
        .filter(F.length("code") == 3)
        .groupBy(*BUDGET_FILE_KEY, "kind", "code")
        .agg(
            sum_phase(PLANNED).alias("planned"),
            sum_phase_or_zero(EXECUTED).alias("executed"),
        )
        .filter(F.col("planned") > 0)
        .withColumn("chapter", F.substring("code", 1, 1))
    )


def cluster_spending(inputs: Inputs, output: str, num_clusters: int = 4) -> DataFrame:
    """Cluster budget files with k-means on their planned spending shares across the ten top-level functional codes."""
    profiles = materialize(
        _build_spending_profiles(inputs.table("budget_rows"), inputs.lookups.categories)
    )
    assignments = materialize(_assign_clusters(profiles, num_clusters))
    centroids = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[digit]) for digit in range(10))).alias(
            "mean_profile"
        ),
        F.count("*").alias("budgets"),
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) ** 2
    )
    return assignments.join(
        CLUSTER_PROFILES.at(inputs.spark, output).overwrite(centroids), "cluster"
    ).select(
        *BUDGET_FILE_KEY,
        "top_code",
        "cluster",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _build_spending_profiles(rows: DataFrame, categories: Pairs) -> DataFrame:
    is_planned_expense = F.col("is_planned") & (F.col("kind") == EXPENSE)
    shares = (
        ratio(
            zero_if_null(F.sum(F.when(F.col("code") == str(digit), F.col("planned")))),
            F.sum("planned"),
        )
        for digit in range(10)
    )
    return (
        with_column_evaluated_once(
            with_phases(rows), "code", label_code("parclsfun_1d", categories)
        )
        .filter(F.col("code").rlike(r"\A\d\z"))
        .groupBy(*BUDGET_FILE_KEY, "code")
        .agg(sum_money("planned", where=is_planned_expense).alias("planned"))
        .filter(F.col("planned") > 0)
        .groupBy(*BUDGET_FILE_KEY)
        .agg(
            F.min_by("code", F.struct(-F.col("planned"), "code")).alias("top_code"),
            F.array(*shares).alias("profile"),
        )
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column using k-means, retrying with a new seed if any cluster is empty."""
    effective_k = profiles.select("profile").distinct().limit(num_clusters).count()
    if effective_k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    training_data = profiles.withColumn("features", array_to_vector(F.col("profile")))
    for seed in range(_MAX_CLUSTERING_ATTEMPTS):
        model = KMeans(
            k=effective_k, predictionCol="cluster", seed=seed, maxIter=100, tol=1e-6
        ).fit(training_data)
        if sum(size > 0 for size in model.summary.clusterSizes) == effective_k:
            return model.transform(training_data).drop("features")
    raise RuntimeError(
        f"k-means found no {effective_k} non-empty clusters in {_MAX_CLUSTERING_ATTEMPTS} attempts."
    )


def suggest_groups(inputs: Inputs, output: str, year: int) -> DataFrame:
    """Predict a group for all unmapped rows and all rows in ``year``, training on earlier years."""
    categories = inputs.lookups.categories

    def build_feature(column: str) -> Column:
        code_or_text = F.coalesce(
            null_if_empty(label_code(column)), null_if_empty(strip(column))
        )
        return F.concat(F.lit(f"{column}:"), code_or_text)

    rows = inputs.table("budget_rows").select(
        "row_id",
        *BUDGET_FILE_KEY,
        group_code(group_no(categories), categories).alias("group_code"),
        F.array(*(build_feature(column) for column in _GROUP_FEATURE_WEIGHTS)).alias(
            "hints"
        ),
    )
    is_mapped = F.col("group_code").isNotNull()
    training_data = rows.filter(is_mapped & (F.col("file_year") < year)).select(
        F.explode(F.array_append("hints", _BIAS_FEATURE)).alias("feature"),
        F.col("group_code").alias("label"),
    )
    model = GROUP_MODEL.at(inputs.spark, output).overwrite(
        fit_feature_votes(training_data.dropna())
    )

    rows_to_score = rows.filter(~is_mapped | (F.col("file_year") == year))
    features = rows_to_score.select(
        "row_id", F.posexplode_outer("hints").alias("no", "feature")
    )
    feature_weight = F.get(F.lit(list(_GROUP_FEATURE_WEIGHTS.values())), "no")
    predictions = predict_labels(
        features.withColumn("emphasis", feature_weight), model, "row_id"
    )
    majority_label = (
        model.filter(F.col("feature") == _BIAS_FEATURE).agg(F.max("label")).scalar()
    )
    suggestions = materialize(
        rows_to_score.join(predictions, "row_id", "left").select(
            "row_id",
            *BUDGET_FILE_KEY,
            "group_code",
            F.coalesce("label", majority_label, group_code(F.lit(0), categories)).alias(
                "suggested_code"
            ),
            zero_if_null("confidence").alias("confidence"),
        )
    )
    is_correct = (F.col("group_code") == F.col("suggested_code")).cast("int")
    accuracy = suggestions.agg(
        F.count("group_code").alias("mapped_rows"), F.avg(is_correct).alias("accuracy")
    )
    GROUP_ACCURACY.at(inputs.spark, output).overwrite(accuracy)
    return suggestions
