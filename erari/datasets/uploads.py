"""Upload requests that publish the costs and debt files as open datasets on the portal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erari.functions.literals import map_lookup

# Dataset display names on the portal.
COSTS_DATASET = "Costes"
DEBT_DATASETS = {
    "debt_total.csv": "Deute total",
    "debt_entity.csv": "Deute entitat",
    "debt_trend.csv": "Evolucio",
}

DATASET_KEY = ("organization_id", "slug")


def filter_dataset_downloads(downloads: DataFrame) -> DataFrame:
    file_name = F.col("file_name")
    is_costs = file_name.startswith("costs_") & file_name.rlike(r"\Acosts_\d{4}\.csv\z")
    return downloads.filter(is_costs | file_name.isin(*DEBT_DATASETS))


def build_upload_requests(downloads: DataFrame, valid_files: DataFrame) -> DataFrame:
    """Build one request per valid file, with the full file contents in UTF-8 as its ``payload``.

    The first request overwrites the dataset, and requests for later years append to it. Debt files
    are already UTF-8 and are sent unchanged.
    """
    is_debt = F.col("file_name").isin(*DEBT_DATASETS)
    dataset_name = F.coalesce(
        map_lookup(F.col("file_name"), DEBT_DATASETS), F.lit(COSTS_DATASET)
    )
    numbered_requests = valid_files.select(
        "organization_id",
        F.translate(F.lower(dataset_name), " ", "-").alias("slug"),
        dataset_name.alias("dataset_name"),
        F.translate(F.lower(dataset_name), " ", "_").alias("table_name"),
        "file_id",
        "file_name",
        "records",
    ).withColumn(
        "request_no",
        F.row_number().over(Window.partitionBy(*DATASET_KEY).orderBy("file_name")),
    )
    payload = F.when(is_debt, F.col("raw_bytes")).otherwise(
        F.decode("raw_bytes", "ISO-8859-1").cast("binary")
    )
    return (
        numbered_requests.join(downloads.select("file_id", "raw_bytes"), "file_id")
        .withColumn("payload", payload)
        .select(
            *DATASET_KEY,
            "request_no",
            "dataset_name",
            "table_name",
            "file_id",
            "file_name",
            (F.col("request_no") > 1).alias("append"),
            "records",
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_sha256"),
            "payload",
        )
    )
