"""Build the custom category catalogue: the portal's display names for groups, programs and projects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erari.budgets.rows import BUDGET_FILE_KEY, CUSTOM, EXPENSE, REVENUE, kind
from erari.functions.literals import typed_literal
from erari.operators.merge import with_stored_id
from erari.operators.reshape import explode_variants, with_column_evaluated_once
from erari.sources.lookups import Pairs, invert_keep_first

CATEGORY_KEY_COLUMNS = ("organization_id", "area_name", "kind", "code")
CREATE, UPDATE, KEEP = "create", "update", "keep"

_NAME_LABEL_COLUMNS = ("programa", "subprograma", "prjnom")


def _extract_coded_labels(
    rows: DataFrame, include_revenue_programs: bool = False, among: Column | None = None
) -> DataFrame:
    """Parse untrimmed, code-prefixed labels into ``code`` and ``name``, skipping rows with a null kind.

    Unlike in the amount aggregations, codes containing ``I`` only match if ``include_revenue_programs`` is set.
    """
    exploded_labels = explode_variants(
        {"label_no": i, "label": F.col(name)}
        for i, name in enumerate(_NAME_LABEL_COLUMNS)
    )
    labels = (
        with_column_evaluated_once(rows, "kind", kind())
        .dropna(subset=["kind"])
        .select("*", exploded_labels)
    )
    code = F.regexp_extract(
        "label", r"\A([I\d-]+)-" if include_revenue_programs else r"\A([\d-]+)-", 1
    )
    name = F.substring_index(F.substr("label", F.length("code") + 2), "\n", 1)
    return (
        with_column_evaluated_once(
            labels if among is None else labels.filter(among), "code", code
        )
        .filter(F.col("code") != "")
        .select(
            *BUDGET_FILE_KEY,
            "kind",
            "row_id",
            "label_no",
            "label",
            "code",
            name.alias("name"),
        )
    )


def _get_name_candidates(
    rows: DataFrame, include_revenue_programs: bool = False
) -> DataFrame:
    """Return the non-empty candidate names for each code."""
    return _extract_coded_labels(rows, include_revenue_programs).filter(
        F.col("name") != ""
    )


def nameless_labels(rows: DataFrame) -> DataFrame:
    """Return labels excluded from the catalogue because they have a code but no name."""
    ends_with_hyphen = F.substring_index("label", "\n", 1).endswith("-")
    return (
        _extract_coded_labels(rows, among=ends_with_hyphen)
        .filter(F.col("name") == "")
        .drop("label_no", "name")
    )


def build_category_catalogue(
    rows: DataFrame,
    files: DataFrame,
    categories: Pairs,
    include_revenue_programs: bool = False,
) -> DataFrame:
    """Return one ``name`` per category for each organization in ``files``.

    Codes in the category lookup use the lookup name for both kinds. Any other code uses its first
    candidate name from the latest year that has one.
    """
    names_by_code = invert_keep_first(categories)
    lookup_categories = (
        files.select("organization_id")
        .distinct()
        .withColumn("kind", F.explode(F.lit([EXPENSE, REVENUE])))
        .select(
            "*",
            F.explode(typed_literal(names_by_code, "map<string,string>")).alias(
                "code", "name"
            ),
        )
    )
    precedence = F.struct(-F.col("file_year").cast("bigint"), "row_id", "label_no")
    return (
        _get_name_candidates(rows, include_revenue_programs)
        .filter(~F.col("code").isin(list(names_by_code)))
        .groupBy("organization_id", "kind", "code")
        .agg(F.min_by("name", precedence).alias("name"))
        .unionByName(lookup_categories)
        .withColumn("area_name", F.lit(CUSTOM))
    )


def get_category_changes(
    catalogue: DataFrame, stored_categories: DataFrame
) -> DataFrame:
    """Map :func:`build_category_catalogue` output to the category schema. New rows have a null ``category_id``."""
    translations = F.struct(F.col("name").alias("ca"), F.col("name").alias("es"))
    return with_stored_id(
        catalogue, stored_categories, CATEGORY_KEY_COLUMNS, "category_id"
    ).select(
        "category_id",
        *CATEGORY_KEY_COLUMNS,
        translations.alias("custom_name_translations"),
    )


def classify_category_actions(
    changes: DataFrame, stored_categories: DataFrame
) -> DataFrame:
    """Return all stored and new categories with their names and ``action``: create, update or keep."""
    unchanged = stored_categories.join(
        changes.dropna(subset=["category_id"]), "category_id", "left_anti"
    )
    return (
        changes.withColumn(
            "action", F.when(F.col("category_id").isNull(), CREATE).otherwise(UPDATE)
        )
        .unionByName(unchanged.withColumn("action", F.lit(KEEP)))
        .select(
            *CATEGORY_KEY_COLUMNS,
            "category_id",
            F.col("custom_name_translations.ca").alias("name_ca"),
            F.col("custom_name_translations.es").alias("name_es"),
            "action",
        )
    )


def build_name_history(rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per range of consecutive years with the same category name.

    Window partitions hold at most one row per year of a category, so they stay small regardless of file size.
    """
    category_key = ["organization_id", "kind", "code"]
    yearly_names = (
        _get_name_candidates(rows)
        .groupBy(*category_key, "file_year")
        .agg(F.min_by("name", F.struct("row_id", "label_no")).alias("name"))
        .repartition(*category_key)
    )
    # Gaps and islands: year minus row number is constant across consecutive years with the same name.
    island_id = F.col("file_year") - F.row_number().over(
        Window.partitionBy(*category_key, "name").orderBy("file_year")
    )
    version_window = Window.partitionBy(*category_key).orderBy("first_year")
    return (
        yearly_names.withColumn("run", island_id)
        .groupBy(*category_key, "name", "run")
        .agg(
            F.min("file_year").alias("first_year"),
            F.max("file_year").alias("last_year"),
        )
        .select(
            *category_key,
            F.row_number().over(version_window).alias("version_no"),
            "first_year",
            "last_year",
            "name",
            F.lead("first_year").over(version_window).isNull().alias("is_latest"),
        )
    )
