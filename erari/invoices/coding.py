"""Suggest budget codes for invoices. The job saves its models, scores with the saved models and reports their accuracy.

The strongest signal is the booking history of similar invoices: those with the same provider or subject
prefix, especially within the same organization. Text features provide a fallback when no booking
matches, since a subject often shares words with a budget label's name.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.budgets.rows import (
    ECONOMIC,
    EXPENSE,
    FUNCTIONAL,
    kind,
    label_code,
    extract_label_name,
)
from erari.functions.numbers import zero_if_null
from erari.functions.text import empty_if_null, strip, null_if_empty
from erari.invoices.bookings import BOOKED_CODE_LENGTH, BOOKED_LABELS, booked_invoices
from erari.invoices.cleaning import BUDGET_CODE_COLUMNS, invoices
from erari.operators.reshape import explode_variants, union_all
from erari.operators.votes import fit_feature_votes, predict_labels
from erari.sinks.tables import Table
from erari.sources.inputs import Inputs
from erari.workspace import run_concurrently, materialize

MODELS = {area: Table(f"invoices/budget_codes/{area}_model") for area in BOOKED_LABELS}
ACCURACY = Table("invoices/budget_codes/accuracy")

# Label columns whose names are used as training text for each area's code.
_NAME_LABEL_COLUMNS = {
    ECONOMIC: ("parclseco", "parclseco_3d"),
    FUNCTIONAL: ("parclsfun", "programa"),
}
# Base weight of a subject token. For comparison, a booking with the same provider and organization has weight 4.
_TEXT_MODEL_WEIGHT = 0.2
# One in N invoices is held out: its booking is excluded from training and used for evaluation.
_HOLDOUT_MODULUS = 5


def suggest_budget_codes(inputs: Inputs, output: str) -> DataFrame:
    """Predict a known three-character code per invoice and area, with a confidence. The code is null if no feature matches.

    ``invoice_bookings`` may be missing or empty. Accuracy on the ``held_out`` invoices that have a
    booking is stored alongside the majority-class baseline.
    """
    spark = inputs.spark
    invoice_rows_df = inputs.table("invoice_rows")
    budget_rows_df = inputs.table("budget_rows")
    booked_df = booked_invoices(
        invoice_rows_df, inputs.table("invoice_bookings"), budget_rows_df
    ).select("row_id", *BUDGET_CODE_COLUMNS)
    samples_df = materialize(
        invoices(invoice_rows_df)
        .select(
            "row_id",
            "organization_id",
            "provider",
            strip("concepte_fra").alias("subject"),
        )
        .withColumns(
            {
                "words": _tokenize("subject"),
                "held_out": F.pmod(F.xxhash64("row_id"), F.lit(_HOLDOUT_MODULUS)) == 0,
            }
        )
        .join(
            booked_df.toDF("row_id", *BOOKED_LABELS).dropna(
                "all", subset=list(BOOKED_LABELS)
            ),
            "row_id",
            "left",
        )
    )

    def fit_and_predict(area: str) -> DataFrame:
        history_df = _explode_history_features(
            samples_df.filter(~F.col("held_out"))
        ).select("feature", F.col(area).alias("label"))
        train_df = union_all(
            [
                history_df,
                _explode_text_features(
                    _tokenize_label_names(budget_rows_df, area)
                ).select("feature", "label"),
            ]
        )
        model_df = (
            MODELS[area]
            .at(spark, output)
            .overwrite(fit_feature_votes(train_df.dropna()))
        )
        predictions_df = predict_labels(
            union_all(
                [
                    _explode_history_features(samples_df),
                    _explode_text_features(samples_df),
                ]
            ),
            model_df,
            "row_id",
        )
        return predictions_df.toDF(
            "row_id", f"{area}_budget_line_code", f"{area}_confidence"
        )

    suggestions_df = samples_df.drop("provider", "words")
    for predictions_df in run_concurrently(
        spark, *(partial(fit_and_predict, area) for area in BOOKED_LABELS)
    ):
        suggestions_df = suggestions_df.join(predictions_df, "row_id", "left")
    suggestions_df = materialize(suggestions_df)
    ACCURACY.at(spark, output).overwrite(
        _compute_accuracy(suggestions_df.filter("held_out"))
    )
    confidences = {
        f"{area}_confidence": zero_if_null(f"{area}_confidence")
        for area in BOOKED_LABELS
    }
    return suggestions_df.withColumns(confidences).drop(*BOOKED_LABELS)


def _compute_accuracy(suggestions_df: DataFrame) -> DataFrame:
    exploded_areas = explode_variants(
        {
            "area": area,
            "booked": F.col(area),
            "suggested": F.col(f"{area}_budget_line_code"),
        }
        for area in BOOKED_LABELS
    )
    return (
        suggestions_df.select(exploded_areas)
        .dropna(subset=["booked"])
        .groupBy("area", "booked")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("suggested") == F.col("booked")).alias("right"),
        )
        .groupBy("area")
        .agg(
            F.sum("cases").alias("invoices"),
            (F.sum("right") / F.sum("cases")).alias("accuracy"),
            (F.max("cases") / F.sum("cases")).alias("commonest_code_accuracy"),
        )
    )


def _tokenize_label_names(budget_rows_df: DataFrame, area: str) -> DataFrame:
    """Tokenize each organization's expense label names into ``words``, with the area's code as the ``label``."""
    return (
        budget_rows_df.filter(kind() == EXPENSE)
        .select(
            "organization_id",
            F.col(BOOKED_LABELS[area]),
            F.explode(F.array(*_NAME_LABEL_COLUMNS[area])).alias("name"),
        )
        .distinct()
        .select(
            label_code(BOOKED_LABELS[area]).alias("label"),
            _tokenize(extract_label_name("name")).alias("words"),
        )
        .filter(F.length("label") == BOOKED_CODE_LENGTH)
    )


def _tokenize(text: Column | str) -> Column:
    """Extract lowercase tokens, dropping numbers and words under three letters (such as articles) as uninformative."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}·]{2,}"), 0)


def _explode_text_features(df: DataFrame) -> DataFrame:
    """Emit a unigram and a bigram row per token. Earlier tokens weigh more, as subjects start with the item purchased."""
    token = F.col("word")
    position_weight = _TEXT_MODEL_WEIGHT / (1 + F.col("no"))
    bigram = F.concat(empty_if_null(F.get("words", F.col("no") - 1)), F.lit(" "), token)
    features = [
        {"feature": bigram, "emphasis": position_weight},
        {"feature": token, "emphasis": position_weight / 2},
    ]
    return df.select("*", F.posexplode("words").alias("no", "word")).select(
        "*", explode_variants(features)
    )


def _explode_history_features(df: DataFrame) -> DataFrame:
    """Emit a row per provider or subject-prefix feature. Organization-scoped features outweigh their global versions."""
    provider = F.concat(F.lit("#"), null_if_empty(F.col("provider")))
    first_token, subject_prefix = (
        F.concat(F.lit("^"), null_if_empty(F.concat_ws(" ", F.slice("words", 1, n))))
        for n in (1, 3)
    )

    def scope_to_org(feature: Column) -> Column:
        return F.concat(F.col("organization_id").cast("string"), feature)

    weighted_features = [
        (scope_to_org(provider), 4.0),
        (provider, 2.0),
        (scope_to_org(first_token), 1.5),
        (subject_prefix, 1.0),
        (first_token, 0.5),
    ]
    return df.select(
        "*",
        explode_variants(
            {"feature": feature, "emphasis": weight}
            for feature, weight in weighted_features
        ),
    )
