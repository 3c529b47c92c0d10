"""Data quality checks that report budget data that would be dropped or misclassified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.budgets.lines import PROGRAM_LENGTH
from erari.budgets.rows import (
    AREA_LABELS,
    BUDGET_FILE_KEY,
    CUSTOM,
    LABELS,
    PHASES,
    PLANNED,
    accrues_in_file_year,
    explode_labels,
    group_code,
    group_no,
    label_code,
    sum_phase_or_zero,
    with_phases,
)
from erari.corrections import Corrections
from erari.functions.numbers import (
    try_cast_money,
    is_grouped_number,
    exceeds_money_precision,
    zero_if_null,
    sum_money_wide,
)
from erari.functions.text import strip
from erari.operators.reshape import (
    explode_variants,
    union_all,
    with_column_evaluated_once,
)
from erari.sources.dimensions import get_population_with_fallback, get_territories
from erari.sources.lookups import Pairs
from erari.sources.schemas import BUDGET_AMOUNT_COLUMNS

OVERSIZED_AMOUNT = "oversized_amount"


def row_violations(rows: DataFrame) -> DataFrame:
    """Return one record per budget row, failed rule and offending column, with the raw value."""
    return _explode_row_violations(rows).dropna(subset=["rule"])


def find_violations_and_files(rows: DataFrame) -> DataFrame:
    """Return :func:`row_violations` plus one row with a null ``rule`` per budget file, in a single scan."""
    return _explode_row_violations(rows).distinct()


def _explode_row_violations(rows: DataFrame) -> DataFrame:
    """Explode each row into its violations, plus a placeholder record containing only the file key."""
    has_kind = F.col("kind").isNotNull()
    is_executed = F.col("is_executed")
    is_updated = F.col("is_updated")
    is_executed_or_updated = is_executed | is_updated
    rules = [
        ("no_kind", "tippartida", ~has_kind),
        ("no_chapter", "parcapitol", F.col("is_planned") & F.isnull("chapter")),
        (
            "null_stage",
            "desacum",
            has_kind & F.isnull("desacum") & accrues_in_file_year(),
        ),
        *(
            ("null_label", label, is_executed_or_updated & F.isnull(label))
            for label in LABELS
        ),
        ("null_amount", "importpartotal", is_executed & F.isnull("importpartotal")),
        (
            "null_amount",
            "importprjpartotal",
            is_executed & F.isnull("importprjpartotal"),
        ),
        (
            "null_amount",
            "importprjpardefin",
            is_updated & F.isnull("importprjpardefin"),
        ),
        *(
            (OVERSIZED_AMOUNT, name, has_kind & exceeds_money_precision(name))
            for name in BUDGET_AMOUNT_COLUMNS
        ),
    ]
    findings = (
        F.when(is_violated, F.array(F.lit(rule), F.lit(column), column))
        for rule, column, is_violated in rules
    )
    finding = F.col("finding")
    return (
        with_phases(rows)
        .withColumn("finding", F.explode(F.array(F.array(), *findings)))
        .filter(finding.isNotNull())
        .select(
            F.when(F.size(finding) > 0, F.col("row_id")).alias("row_id"),
            F.get(finding, 0).alias("rule"),
            F.get(finding, 1).alias("column_name"),
            *BUDGET_FILE_KEY,
            F.get(finding, 2).alias("cell"),
        )
    )


def check_population_coverage(
    files: DataFrame, places: DataFrame, populations: DataFrame
) -> DataFrame:
    """Flag whether each budget file has the place and population data required to load its phases."""
    has_place = F.col("province_id").isNotNull()
    planned_loadable = has_place & (zero_if_null("population") > 0)
    return (
        files.join(get_territories(places), "organization_id", "left")
        .join(get_population_with_fallback(populations), list(BUDGET_FILE_KEY), "left")
        .select(
            *files.columns,
            has_place.alias("has_place"),
            "population",
            "population_year",
            planned_loadable.alias("planned_loadable"),
            (
                planned_loadable
                & F.col("population_year").eqNullSafe(F.col("file_year"))
            ).alias("executed_loadable"),
        )
    )


def budget_files(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BUDGET_FILE_KEY).agg(F.count("*").alias("row_count"))


def compute_thousands_separator_impact(rows: DataFrame) -> DataFrame:
    """Return the chapter totals that would change if dots were parsed as thousands separators, with the difference.

    Only rows containing such an amount can differ, so those rows are summed before and after correction.
    """
    group_columns = [*BUDGET_FILE_KEY, "phase", "kind", "chapter"]

    def unpivot_amounts(df: DataFrame, version: str) -> DataFrame:
        exploded_phases = explode_variants(
            {"phase": F.when(F.col(f"is_{phase}"), phase), "amount": F.col(phase)}
            for phase in PHASES
        )
        unpivoted = with_phases(df).select(
            *BUDGET_FILE_KEY, "kind", "chapter", exploded_phases
        )
        return unpivoted.dropna(subset=["phase", "chapter"]).withColumn(
            "version", F.lit(version)
        )

    def sum_amounts(version: str) -> Column:
        return sum_money_wide("amount", where=F.col("version") == version)

    affected_rows = rows.filter(
        F.greatest(
            *(
                F.col(name).contains(".") & is_grouped_number(name)
                for name in BUDGET_AMOUNT_COLUMNS
            )
        )
    )
    corrected_rows = Corrections(thousands_points=True).of_sums(affected_rows)
    return (
        union_all(
            [
                unpivot_amounts(rows, "published"),
                unpivot_amounts(affected_rows, "misread"),
                unpivot_amounts(corrected_rows, "meant"),
            ]
        )
        .groupBy(*group_columns)
        .agg(
            try_cast_money(sum_amounts("published")).alias("published"),
            try_cast_money(sum_amounts("meant") - sum_amounts("misread")).alias("lost"),
        )
        .filter(F.col("lost") != 0)
        .withColumn("corrected", try_cast_money(F.col("published") + F.col("lost")))
    )


def find_unmapped_labels(rows: DataFrame, categories: Pairs) -> DataFrame:
    """Return labels with no code or category mapping, with their planned totals across all organizations."""
    return (
        with_column_evaluated_once(
            with_phases(rows).select("*", explode_labels()),
            "code",
            label_code("label", categories),
        )
        .filter(F.col("code") == "")
        .groupBy(
            F.get(F.lit(list(LABELS)), "label_no").alias("column_name"),
            strip("label").alias("label_text"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("organization_id").alias("organizations"),
            sum_phase_or_zero(PLANNED).alias("planned_amount"),
        )
    )


def find_parent_conflicts(rows: DataFrame, categories: Pairs) -> DataFrame:
    """Return planned programs assigned to multiple groups, with their published and most frequent parents."""
    planned_rows = with_phases(rows).filter("is_planned")
    code_columns = {
        f"{label}_code": label_code(label, categories) for label in AREA_LABELS[CUSTOM]
    }
    group_counts = (
        planned_rows.withColumns(
            {**code_columns, "group_code": group_code(group_no(categories), categories)}
        )
        .withColumn("code", F.explode(F.array_distinct(F.array(*code_columns))))
        .filter(F.length("code") == PROGRAM_LENGTH)
        .groupBy(*BUDGET_FILE_KEY, "kind", "code", "group_code")
        .agg(F.count("*").alias("rows"), F.max("row_id").alias("last_row"))
    )
    frequency_sort_key = F.struct(-F.col("rows"), F.isnull("group_code"), "group_code")
    return (
        group_counts.groupBy(*BUDGET_FILE_KEY, "kind", "code")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("group_codes"),
            F.max_by("group_code", "last_row").alias("last_parent"),
            F.min_by("group_code", frequency_sort_key).alias("usual_parent"),
            F.max("rows").alias("usual_rows"),
        )
        .filter(F.col("group_codes") > 1)
        .withColumn(
            "disagrees", ~F.col("last_parent").eqNullSafe(F.col("usual_parent"))
        )
    )
