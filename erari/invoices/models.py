"""Predict which invoices will be paid late. The job saves its model and scores with the saved model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.numbers import ratio
from erari.invoices.cleaning import invoices, with_payment_delay
from erari.invoices.payments import PAYMENT_TERM_DAYS
from erari.operators.effects import fit_effects, with_score
from erari.operators.ordered import compute_distribution
from erari.operators.reshape import prepare_for_skew_join
from erari.sinks.tables import Table
from erari.sources.inputs import Inputs
from erari.workspace import materialize

LATE_PAYMENT_MODEL = Table("invoices/late_payment/model")
LATE_PAYMENT_METRICS = Table("invoices/late_payment/quality")

_LATE_PAYMENT_FACTORS = (
    (),
    ("organization_id",),
    ("magnitude",),
    ("month",),
    ("provider",),
)
# Shrinks each factor level's log-odds towards zero, equivalent to a prior of 20 invoices, half of them late.
_REGULARIZATION_STRENGTH = 5.0


def predict_late_payments(inputs: Inputs, output: str, year: int) -> DataFrame:
    """Predict the late-payment probability of each invoice from ``year`` onwards, training on earlier settled invoices.

    Uses logistic regression with additive log-odds effects for organization, amount magnitude, month and provider.
    """
    samples_df = materialize(
        with_payment_delay(invoices(inputs.table("invoice_rows"))).select(
            "row_id",
            "organization_id",
            "provider",
            "invoice_year",
            F.month("invoice_date").alias("month"),
            F.floor(F.log1p(F.greatest("amount", F.lit(0)))).alias("magnitude"),
            (F.col("delay") > PAYMENT_TERM_DAYS).alias("late"),
        )
    )

    def compute_newton_step(log_odds: Column) -> Column:
        probability = _sigmoid(log_odds)
        return F.sum(F.col("late").cast("int") - probability) / (
            F.sum(probability * (1 - probability)) + _REGULARIZATION_STRENGTH
        )

    train_df = samples_df.filter(
        (F.col("invoice_year") < year) & F.col("late").isNotNull()
    )
    effects_df = fit_effects(train_df, _LATE_PAYMENT_FACTORS, compute_newton_step)
    model_df = LATE_PAYMENT_MODEL.at(inputs.spark, output).overwrite(effects_df)
    predictions_df = materialize(
        with_score(
            samples_df.filter(F.col("invoice_year") >= year),
            model_df,
            _LATE_PAYMENT_FACTORS,
        ).select(
            "row_id",
            "organization_id",
            "invoice_year",
            "late",
            _sigmoid(F.col("score")).alias("late_probability"),
        )
    )
    LATE_PAYMENT_METRICS.at(inputs.spark, output).overwrite(
        _compute_roc_auc(predictions_df)
    )
    return predictions_df.drop("invoice_year")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _compute_roc_auc(predictions_df: DataFrame) -> DataFrame:
    """Compute ROC AUC per year over settled invoices, using the rank sum of the late invoices.

    Probabilities are truncated to seven decimal places to bound the number of distinct values to sort.
    """
    labeled_df = predictions_df.dropna(subset=["late"]).withColumn(
        "grade", F.floor(F.col("late_probability") * 1e7)
    )
    is_late = F.col("late")
    late_count = F.col("late_invoices").cast("double")
    mid_rank = F.col("rows_below") + (F.col("ties") + 1) / 2
    return (
        labeled_df.join(
            prepare_for_skew_join(
                compute_distribution(labeled_df, ["invoice_year"], "grade")
            ),
            ["invoice_year", "grade"],
        )
        .groupBy("invoice_year")
        .agg(
            F.count("*").alias("settled_invoices"),
            F.count_if(is_late).alias("late_invoices"),
            F.avg((F.col("late_probability") - is_late.cast("int")) ** 2).alias(
                "brier_score"
            ),
            F.sum(F.when(is_late, mid_rank)).alias("rank_sum"),
        )
        .withColumn(
            "auc",
            ratio(
                F.col("rank_sum") - late_count * (late_count + 1) / 2,
                late_count * (F.col("settled_invoices") - late_count),
            ),
        )
        .drop("rank_sum")
    )
