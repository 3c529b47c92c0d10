"""Read input tables directly from downloaded files.

The input directory has one subdirectory per organization, named after its ID::

    8101/csv/budget_2025.csv            any CSV download; dated subdirectories of csv/ may hold older ones
    8101/investments/index/*.json       names ending in -new.json come from the new API
    8101/investments/details/*.json
    8101/investments/stored.json        the portal's listing of its existing projects
    8101/investments/keep/*.txt         whitespace-separated public codes that must not be deleted
    8101/plans/action_2024.json

The top level also contains ``form.json`` (the portal's definition of the investment form) and the
CSV files ``places.csv``, ``populations.csv`` and ``lookup_entries.csv``.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from erari.filesystem import HadoopDirectory
from erari.functions.json_values import as_text, member, parse_json_strict
from erari.operators.reshape import with_column_evaluated_once
from erari.sources.schemas import SCHEMAS

# Plan fields kept as raw JSON because the source sends either a string or an array, mapped to their source keys.
_JSON_TEXT_FIELDS = {
    "l_valoracions": "l_valoracions",
    "nom_responsable": "nom_responsable",
    "nomouact": "NomOUAct",
}

_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, content binary"

_FORM_SCHEMA = """data array<struct<attributes struct<
    uid string, field_type string,
    vocabulary_terms array<struct<id bigint, external_id string, name string, name_translations struct<ca string>>>,
    options struct<vocabulary_id string, configuration struct<
        vocabulary_type string, plugin_type string,
        plugin_configuration struct<
            columns array<struct<id string, type string, dataSource string>>, vocabulary_ids array<string>
        >
    >>
>>>"""


def _read_files(
    spark: SparkSession, folder: str, subpath: str, file_pattern: str
) -> DataFrame:
    """Read the files under each organization's ``subpath`` whose relative path matches ``file_pattern``.

    No other directories are listed. ``subpath`` may also be a single file, with an empty ``file_pattern``.
    """
    path_glob = f"[0-9]*/{subpath}"
    path_regex = rf"/(\d+)/{re.escape(subpath)}{file_pattern and '/'}{file_pattern}\z"
    if HadoopDirectory(spark, folder).has_any(path_glob):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(f"{folder}/{path_glob}")
        )
        files_df = files_df.filter(F.col("_metadata.file_path").rlike(path_regex))
    else:
        files_df = spark.createDataFrame([], _BINARY_FILE_SCHEMA)
    return files_df.select(
        F.regexp_extract("path", path_regex, 1).cast("bigint").alias("organization_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("fetched_at"),
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("content").alias("raw_bytes"),
        F.col("content").cast("string").alias("text"),
    )


def source_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = _read_files(spark, folder, "csv", r"(?:[^/]+/)?[^/]+\.csv")
    return files_df.select(
        "file_id", "organization_id", "file_name", "fetched_at", "raw_bytes"
    )


def investment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the investment index documents, assigning ``document_id`` in fetch order."""
    return _read_files(spark, folder, "investments/index", r"[^/]+\.json").select(
        (
            F.shiftleft(F.unix_millis("fetched_at"), 20)
            + F.pmod("file_id", F.lit(1 << 20))
        ).alias("document_id"),
        "organization_id",
        F.col("file_name").endswith("-new.json").alias("new_api"),
        F.col("text").alias("raw_json"),
    )


def investment_details(spark: SparkSession, folder: str) -> DataFrame:
    files_df = _read_files(spark, folder, "investments/details", r"[^/]+\.json")
    return files_df.select(
        "file_name", "organization_id", "fetched_at", F.col("text").alias("raw_json")
    )


def _read_plan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each plan file into ``nodes``, which is null if the file is not a single JSON array."""
    files_df = _read_files(spark, folder, "plans", r"[^/]+\.json")
    plans_df = files_df.withColumn(
        "plan_name", F.regexp_replace("file_name", r"\.json\z", "")
    )
    return with_column_evaluated_once(
        plans_df, "nodes", parse_json_strict("text", "array<variant>")
    )


def find_unreadable_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan files that cannot be parsed because they are truncated or otherwise not the expected JSON."""
    return (
        _read_plan_files(spark, folder)
        .filter(F.isnull("nodes"))
        .select("organization_id", "plan_name", "fetched_at")
    )


def plan_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per plan node. ``row_id`` is the node's position within its plan."""

    def extract_field(field: StructField) -> Column:
        if field.name in _JSON_TEXT_FIELDS:
            return F.to_json(member(F.col("node"), _JSON_TEXT_FIELDS[field.name]))
        value = member(F.col("node"), field.name)
        return (
            value.try_cast(field.dataType)
            if isinstance(field.dataType, ArrayType)
            else as_text(value)
        )

    return (
        _read_plan_files(spark, folder)
        .select("*", F.posexplode("nodes").alias("position", "node"))
        .select(
            F.col("position").cast("bigint").alias("row_id"),
            "organization_id",
            "plan_name",
            *(
                extract_field(field).alias(field.name)
                for field in StructType.fromDDL(SCHEMAS["plan_nodes"])[3:]
            ),
        )
    )


def stored_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Read the portal's project listings. A truncated one fails the job so it is not mistaken for an empty portal."""
    project = F.col("project")
    error_message = F.format_string(
        "%s of organization %d is not the expected JSON.",
        "file_name",
        "organization_id",
    )
    projects = F.coalesce(
        parse_json_strict("text", "struct<data: array<variant>>").data,
        F.raise_error(error_message),
    )
    return (
        _read_files(spark, folder, "investments/stored.json", "")
        .withColumn("project", F.explode(projects))
        .select(
            as_text(member(project, "id")).cast("bigint").alias("stored_id"),
            "organization_id",
            F.lit(None).cast("string").alias("plan_name"),
            as_text(member(project, "attributes.external_id")).alias("external_id"),
            as_text(member(project, "attributes.title_translations.ca")).alias("title"),
        )
    )


def kept_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct codes across each organization's keep lists."""
    codes = F.explode(F.regexp_extract_all("text", F.lit(r"\S+"), 0)).alias(
        "external_id"
    )
    return (
        _read_files(spark, folder, "investments/keep", r"[^/]+\.txt")
        .select("organization_id", codes)
        .distinct()
    )


def custom_fields(spark: SparkSession, folder: str) -> DataFrame:
    form_df = (
        spark.read.schema(_FORM_SCHEMA)
        .options(multiLine=True, mode="FAILFAST")
        .json(f"{folder}/form.json")
    )
    configuration = F.col("options.configuration")
    columns = configuration.plugin_configuration["columns"]
    return form_df.select(F.inline("data.attributes")).select(
        "uid",
        "field_type",
        "options.vocabulary_id",
        configuration.vocabulary_type.alias("vocabulary_type"),
        configuration.plugin_type.alias("plugin_type"),
        columns.cast(
            "array<struct<id string, column_type string, data_source string>>"
        ).alias("table_columns"),
        configuration.plugin_configuration.vocabulary_ids.alias("vocabulary_ids"),
        "vocabulary_terms",
    )


def _make_csv_reader(table_name: str) -> Callable[[SparkSession, str], DataFrame]:
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return (
        lambda spark, folder: spark.read.schema(SCHEMAS[table_name])
        .options(**options)
        .csv(f"{folder}/{table_name}.csv")
    )


READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "source_files": source_files,
    "investment_index": investment_index,
    "investment_details": investment_details,
    "plan_nodes": plan_nodes,
    "stored_projects": stored_projects,
    "stored_categories": lambda spark, _: spark.createDataFrame(
        [], SCHEMAS["stored_categories"]
    ),
    "invoice_bookings": lambda spark, _: spark.createDataFrame(
        [], SCHEMAS["invoice_bookings"]
    ),
    "custom_fields": custom_fields,
    "places": _make_csv_reader("places"),
    "populations": _make_csv_reader("populations"),
    "lookup_entries": _make_csv_reader("lookup_entries"),
}
