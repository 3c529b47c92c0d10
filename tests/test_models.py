"""Evaluate the models on held-out data."""

import math
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from erari.budgets import models as budget_models
from erari.budgets import sql as budget_sql
from erari.functions.dates import invoice_day
from erari.invoices import coding
from erari.invoices import models as invoice_models
from erari.invoices.cleaning import BUDGET_CODE_COLUMNS, SKIPPED_STATES
from erari.invoices.sql import INVOICES_CTE
from erari.sources.inputs import Inputs
from erari.streaming.sql import BOOKED_INVOICES
from tests.building import budget_row, invoice_row
from tests.comparing import (
    assert_same_rows,
    grouped,
    to_sorted_tuples,
    records,
    query_duckdb,
)


def test_forecast_outperforms_planned_amount_baseline(spark, folder, output):
    forecasts = records(
        budget_models.forecast_execution(Inputs(spark, folder), output, 2026)
    )
    expected = [
        row
        for row in query_duckdb(budget_sql.CONCEPT_SUMS, folder)
        if row["file_year"] == 2026
    ]
    columns = ("organization_id", "kind", "code", "planned", "executed")
    assert to_sorted_tuples(forecasts, *columns) == to_sorted_tuples(expected, *columns)
    assert all(0 <= row["forecast"] < math.inf for row in forecasts)
    (metrics,) = records(budget_models.FORECAST_ERROR.at(spark, output).read())
    assert metrics["forecast_error"] == pytest.approx(
        sum(abs(row["forecast"] - float(row["executed"])) for row in forecasts)
    )
    assert (
        len(forecasts) < 200 or metrics["forecast_error"] <= 0.7 * metrics["plan_error"]
    )


def test_forecast_has_no_target_leakage(spark, sample, tmp_path):
    inputs = Inputs(spark, sample)
    masked_df = inputs.table("budget_rows").withColumn(
        "importpartotal", F.expr("if(file_year < 2026, importpartotal, '1')")
    )
    original_result, masked_result = (
        budget_models.forecast_execution(model_inputs, str(tmp_path), 2026).drop(
            "executed"
        )
        for model_inputs in (inputs, inputs.with_tables(budget_rows=masked_df))
    )
    assert_same_rows(original_result, records(masked_result))


def test_budgets_are_assigned_to_nearest_centroid(spark, folder, output):
    get_budget_key = itemgetter("organization_id", "file_year")
    profiles = {}
    for budget_key, rows in grouped(
        query_duckdb(budget_sql.FUNCTION_SUMS, folder), get_budget_key
    ).items():
        totals = np.bincount(
            [int(row["code"]) for row in rows],
            [float(row["planned"]) for row in rows],
            10,
        )
        profiles[budget_key] = totals / totals.sum()
    result = records(budget_models.cluster_spending(Inputs(spark, folder), output))
    clusters = grouped(result, itemgetter("cluster"))
    centroids = {
        cluster: np.mean([profiles[get_budget_key(row)] for row in rows], axis=0)
        for cluster, rows in clusters.items()
    }
    assert sorted(map(get_budget_key, result)) == sorted(profiles)
    assert sorted(centroids) == [0, 1, 2, 3]
    for row in result:
        distances = {
            cluster: np.linalg.norm(profiles[get_budget_key(row)] - centroid)
            for cluster, centroid in centroids.items()
        }
        assert row["top_code"] == str(profiles[get_budget_key(row)].argmax())
        assert (
            row["distance"]
            == pytest.approx(distances[row["cluster"]])
            == min(distances.values())
        )
    sizes = to_sorted_tuples(
        budget_models.CLUSTER_PROFILES.at(spark, output).read(), "cluster", "budgets"
    )
    assert dict(sizes) == {cluster: len(rows) for cluster, rows in clusters.items()}


@pytest.mark.parametrize("functions", [["1", "1", "1"], ["1", "2", "1"]])
def test_cluster_count_is_capped_at_distinct_profile_count(
    inputs_of, output, functions
):
    rows = [
        budget_row(organization_id=org_id, parclsfun_1d=f"{code}-F")
        for org_id, code in enumerate(functions)
    ]
    result = set(
        to_sorted_tuples(
            budget_models.cluster_spending(inputs_of(budget_rows=rows), output),
            "cluster",
            "top_code",
            "distance",
        )
    )
    assert sorted((cluster, distance) for cluster, _, distance in result) == [
        (cluster, 0) for cluster in range(len(set(functions)))
    ]


def test_group_suggestions_meet_accuracy_threshold(spark, folder, output):
    inputs = Inputs(spark, folder)
    suggestions = records(budget_models.suggest_groups(inputs, output, 2026))
    rows_to_score = query_duckdb(
        f"{budget_sql.ROW_GROUP_CODES} WHERE group_code IS NULL OR file_year = 2026",
        folder,
    )
    assert to_sorted_tuples(suggestions, *rows_to_score[0]) == to_sorted_tuples(
        rows_to_score, *rows_to_score[0]
    )
    assert {row["suggested_code"] for row in suggestions} <= {
        code for _, code in inputs.lookups.categories
    }
    assert all(0 <= row["confidence"] <= 1 for row in suggestions)
    is_correct = [
        row["suggested_code"] == row["group_code"]
        for row in suggestions
        if row["group_code"]
    ]
    assert to_sorted_tuples(
        budget_models.GROUP_ACCURACY.at(spark, output).read(), "accuracy"
    ) == [(pytest.approx(np.mean(is_correct)),)]
    assert len(is_correct) < 1000 or np.mean(is_correct) >= 0.85


def test_group_suggestions_have_no_target_leakage(spark, sample, tmp_path):
    inputs = Inputs(spark, sample)
    masked_group = F.when(F.col("file_year") < 2026, F.col("parclsfun_grp")).otherwise(
        inputs.lookups.categories[0][0]
    )
    masked_inputs = inputs.with_tables(
        budget_rows=inputs.table("budget_rows").withColumn(
            "parclsfun_grp", masked_group
        )
    )
    original_result, masked_result = (
        budget_models.suggest_groups(model_inputs, str(tmp_path), 2026).drop(
            "group_code"
        )
        for model_inputs in (inputs, masked_inputs)
    )
    assert_same_rows(original_result, records(masked_result))


def test_suggests_fallback_group_without_training_data(inputs_of, output):
    suggestions_df = budget_models.suggest_groups(
        inputs_of(budget_rows=[budget_row(file_year=2026)]), output, 2026
    )
    assert to_sorted_tuples(
        suggestions_df, "group_code", "suggested_code", "confidence"
    ) == [("10", "9", 0)]


def test_late_payment_predictions_meet_auc_threshold(spark, folder, output):
    predictions = records(
        invoice_models.predict_late_payments(Inputs(spark, folder), output, 2026)
    )
    labels_sql = f"""{INVOICES_CTE}
        SELECT row_id, if(paid AND delay >= 0, delay > 30, NULL) AS late FROM invoice WHERE invoice_year >= 2026
    """
    assert to_sorted_tuples(predictions, "row_id", "late") == to_sorted_tuples(
        query_duckdb(labels_sql, folder), "row_id", "late"
    )
    assert all(0 <= row["late_probability"] <= 1 for row in predictions)
    late_scores, on_time_scores = (
        [row["late_probability"] for row in predictions if row["late"] is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(late_scores, on_time_scores)).mean() + 1) / 2
    assert to_sorted_tuples(
        invoice_models.LATE_PAYMENT_METRICS.at(spark, output).read(), "auc"
    ) == [(pytest.approx(auc),)]
    assert len(late_scores) + len(on_time_scores) < 1000 or auc >= 0.7


def test_late_payment_predictions_have_no_target_leakage(spark, sample, tmp_path):
    inputs = Inputs(spark, sample)
    is_held_out = F.year(invoice_day("data_fra")) >= 2026
    masked_cols = {
        "data_pagament": F.when(is_held_out, "1-JAN-2030").otherwise(
            F.col("data_pagament")
        ),
        "estat_fra": F.when(
            is_held_out & ~F.col("estat_fra").isin(*SKIPPED_STATES), "Pagada"
        ).otherwise(F.col("estat_fra")),
    }
    masked_inputs = inputs.with_tables(
        invoice_rows=inputs.table("invoice_rows").withColumns(masked_cols)
    )
    original_result, masked_result = (
        invoice_models.predict_late_payments(model_inputs, str(tmp_path), 2026).drop(
            "late"
        )
        for model_inputs in (inputs, masked_inputs)
    )
    assert_same_rows(original_result, records(masked_result))


def test_budget_codes_use_organization_bookings_with_text_match_fallback(
    inputs_of, output
):
    cleaning_fields = {
        "parclseco_3d": "227-Treballs",
        "parclseco": "22700-Neteja i sanejament",
        "programa": None,
    }
    budgets = [
        budget_row(parclseco="22100-Energia elèctrica"),
        budget_row(**cleaning_fields, parclsfun="163-Vies"),
        budget_row(**cleaning_fields, parclsfun="323-Escoles", organization_id=2),
    ]
    cases = [
        (1, "A1", "Factura d'ENERGIA per a l'enllumenat"),
        (1, "A2", "Res"),
        (1, None, None),
    ]
    cases += [(1, "B1", "Neteja de març"), (2, "B1", "Març")] + [
        (1, "B1", "Gener"),
        (2, "B1", "Gener"),
    ] * 5
    invoices = [
        invoice_row(organization_id=org_id, nif_prov=tax_id, concepte_fra=subject)
        for org_id, tax_id, subject in cases
    ]
    bookings = [
        {"invoice_row_id": row_id, "economic_code": "227", "functional_code": code}
        for row_id in range(6, 16)
        for code in ("165", ("163", "323")[row_id % 2])
    ]
    inputs = inputs_of(
        budget_rows=budgets, invoice_rows=invoices, invoice_bookings=bookings
    )
    codes = to_sorted_tuples(
        coding.suggest_budget_codes(inputs, output), "row_id", *BUDGET_CODE_COLUMNS
    )
    assert codes[:5] == [
        (1, "221", "165"),
        (2, None, None),
        (3, None, None),
        (4, "227", "163"),
        (5, "227", "323"),
    ]


def test_budget_codes_outperform_majority_class_baseline_on_held_out_bookings(
    spark, sample, output
):
    inputs = Inputs(spark, sample)
    suggestions_df = coding.suggest_budget_codes(inputs, output)
    metrics = {
        row["area"]: row for row in records(coding.ACCURACY.at(spark, output).read())
    }
    labels = {row["row_id"]: row for row in query_duckdb(BOOKED_INVOICES, sample)}
    held_out_df = suggestions_df.filter("held_out")
    for area, column in zip(("economic", "functional"), BUDGET_CODE_COLUMNS):
        is_correct = [
            code == labels[row_id][column]
            for row_id, code in to_sorted_tuples(held_out_df, "row_id", column)
            if labels[row_id][column]
        ]
        assert metrics[area]["accuracy"] == pytest.approx(np.mean(is_correct))
        assert np.mean(is_correct) > max(
            0.75, 2 * metrics[area]["commonest_code_accuracy"]
        )
    held_out_ids = held_out_df.select(F.col("row_id").alias("invoice_row_id"))
    train_inputs = inputs.with_tables(
        invoice_bookings=inputs.table("invoice_bookings").join(
            held_out_ids, held_out_ids.columns, "anti"
        )
    )
    assert_same_rows(
        coding.suggest_budget_codes(train_inputs, output), records(suggestions_df)
    )


def test_subjects_with_subconcept_prefix_get_matching_code(spark, sample, output):
    prefix_match_sql = f"""{INVOICES_CTE}
        SELECT row_id, arg_max(code, length(name)) AS code FROM invoice JOIN (
            SELECT left(parclseco, 3) AS code, substr(parclseco, 7) AS name FROM budget_rows
            WHERE tippartida = 'Despeses' AND regexp_matches(parclseco, '^[0-9]{{5}}-.') GROUP BY ALL
        ) ON starts_with(concepte_fra, name || ' ') GROUP BY row_id
    """
    expected = to_sorted_tuples(
        query_duckdb(prefix_match_sql, sample), "row_id", "code"
    )
    inputs = Inputs(spark, sample)
    unlabeled_inputs = inputs.with_tables(
        invoice_bookings=inputs.table("invoice_bookings").limit(0)
    )
    actual = to_sorted_tuples(
        coding.suggest_budget_codes(unlabeled_inputs, output),
        "row_id",
        "economic_budget_line_code",
    )
    assert len(set(expected) & set(actual)) >= 0.9 * len(expected) > 1000
