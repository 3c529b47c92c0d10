"""Data quality reports on downloaded files, and cost and debt metrics derived from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erari.budgets.rows import EXECUTED, REVENUE, sum_phase, with_phases
from erari.datasets.uploads import filter_dataset_downloads
from erari.functions.dates import to_utc_date
from erari.functions.numbers import (
    amount,
    integer,
    sum_money,
    zero_if_null,
    per_capita,
    ratio,
)
from erari.functions.text import strip
from erari.sources.dimensions import get_population
from erari.sources.downloads import (
    FILE_KEY,
    VERSION_COLUMNS,
    validate_downloads,
    get_latest_valid_files,
    read_open_records,
    read_records,
    filter_yearly_downloads,
)
from erari.sources.lookups import Pairs
from erari.workspace import materialize

COST_HEADERS = {"service": "concepte", "cost_text": "import"}
# Recurring revenue chapters: taxes, fees, transfers and property income.
OPERATING_REVENUE_CHAPTERS = ("1", "2", "3", "4", "5")


def _read_current_records(
    downloads: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    return read_records(
        downloads,
        materialize(get_latest_valid_files(validate_downloads(downloads))),
        headers,
    )


def extract_raw_amounts(downloads: DataFrame) -> DataFrame:
    """Return each raw amount ``cell`` in the current costs and debt files, with a ``column_name`` like ``costs.import``."""
    dataset = F.regexp_extract("file_name", r"\A(costs|\w+)", 1)
    records = _read_current_records(
        filter_dataset_downloads(downloads), {"cell": "import"}
    )
    return records.select(
        "organization_id",
        F.concat(dataset, F.lit(".import")).alias("column_name"),
        "cell",
    )


def compute_yearly_cost_change(
    downloads: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute each service's annual cost, cost per capita and year-over-year change."""
    cost = F.col("cost")
    previous_cost = F.col("previous_cost")
    previous_year_window = (
        Window.partitionBy("organization_id", "service")
        .orderBy("file_year")
        .rangeBetween(-1, -1)
    )
    return (
        _read_current_records(filter_yearly_downloads(downloads, "costs"), COST_HEADERS)
        .withColumn("service", strip("service"))
        .filter(F.col("service") != "")
        .groupBy("organization_id", "file_year", "service")
        .agg(sum_money(amount("cost_text")).alias("cost"))
        .withColumn("previous_cost", F.max(cost).over(previous_year_window))
        .join(
            get_population(populations, "file_year"),
            ["organization_id", "file_year"],
            "left",
        )
        .select(
            "organization_id",
            "file_year",
            "service",
            cost,
            per_capita(cost, F.col("population")).alias("cost_per_inhabitant"),
            previous_cost,
            ratio(cost - previous_cost, previous_cost).alias("change_rate"),
        )
    )


def compute_debt_burden(
    downloads: DataFrame, budget_rows: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute each organization's annual debt, debt per capita and ratio of debt to executed operating revenue."""
    join_keys = ["organization_id", "fiscal_year"]
    debts = (
        _read_current_records(
            downloads.filter(F.col("file_name") == "debt_total.csv"),
            {"year": "any", "sum": "import"},
        )
        .withColumn("fiscal_year", integer("year").try_cast("int"))
        .filter(F.col("fiscal_year").between(1, 9999))
        .groupBy(*join_keys)
        .agg(sum_money(amount("sum")).alias("debt"))
    )
    revenues = (
        with_phases(budget_rows)
        .filter(
            (F.col("kind") == REVENUE)
            & F.col("chapter").isin(*OPERATING_REVENUE_CHAPTERS)
        )
        .groupBy("organization_id", F.col("file_year").alias("fiscal_year"))
        .agg(sum_phase(EXECUTED).alias("current_revenue"))
    )
    return (
        debts.join(revenues, join_keys, "left")
        .join(get_population(populations, "fiscal_year"), join_keys, "left")
        .select(
            *join_keys,
            "debt",
            per_capita(F.col("debt"), F.col("population")).alias("debt_per_inhabitant"),
            "current_revenue",
            ratio(F.col("debt"), F.col("current_revenue")).alias("debt_ratio"),
        )
    )


def profile_columns(downloads: DataFrame) -> DataFrame:
    """Compute file counts, distinct header positions and value statistics per file name and column."""
    join_keys = ["file_name", "column_name"]
    downloads = downloads.filter(
        F.col("file_name").startswith("costs") | F.col("file_name").startswith("debt")
    )
    current_files = materialize(get_latest_valid_files(validate_downloads(downloads)))
    header_stats = (
        current_files.select(
            "file_name",
            "records",
            F.posexplode("header").alias("position", "column_name"),
        )
        .dropna(subset=["column_name"])
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("files"),
            F.count_distinct("position").alias("positions"),
            F.sum("records").alias("cells"),
        )
    )
    value_stats = (
        read_open_records(downloads, current_files)
        .select("file_name", F.explode("cells").alias("column_name", "cell"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("filled_cells"),
            F.count_distinct("cell").alias("distinct_values"),
            F.max(F.length("cell")).alias("max_length"),
        )
    )
    return (
        header_stats.join(value_stats, join_keys, "left")
        .join(
            current_files.groupBy("file_name").agg(F.count("*").alias("all_files")),
            "file_name",
        )
        .select(
            *join_keys,
            "all_files",
            "files",
            "positions",
            zero_if_null("filled_cells").alias("filled_cells"),
            (F.col("cells") - zero_if_null("filled_cells")).alias("null_cells"),
            zero_if_null("distinct_values").alias("distinct_values"),
            "max_length",
        )
    )


def check_source_freshness(downloads: DataFrame, quote_repairs: Pairs) -> DataFrame:
    """Check whether the current file is the latest download for each organization and file name.

    Malformed downloads are not loaded, so a broken source can silently leave stale data in
    place. ``status`` is ``fresh``, ``stale`` (with ``failures_since`` and ``days_behind``) or
    ``never_loaded``.
    """
    checks = validate_downloads(downloads, quote_repairs).select(
        *FILE_KEY, *VERSION_COLUMNS, "problem"
    )
    version = F.struct(*VERSION_COLUMNS)
    current_version = F.col("in_force")
    status = (
        F.when(current_version.isNull(), "never_loaded")
        .when(F.col("failures_since") > 0, "stale")
        .otherwise("fresh")
    )
    return (
        checks.join(
            get_latest_valid_files(checks).select(*FILE_KEY, version.alias("in_force")),
            list(FILE_KEY),
            "left",
        )
        .groupBy(*FILE_KEY, "in_force")
        .agg(
            F.count("*").alias("downloads"),
            F.count_if(current_version.isNull() | (version > current_version)).alias(
                "failures_since"
            ),
            F.max_by("problem", version).alias("last_problem"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumns(
            {
                "current_file_id": current_version.file_id,
                "days_behind": F.datediff(
                    to_utc_date("last_fetched_at"),
                    to_utc_date(current_version.fetched_at),
                ),
                "status": status,
            }
        )
        .drop("in_force")
    )
