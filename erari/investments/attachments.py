"""Extraction of the base64-encoded images and documents embedded in project detail files.

Attachments account for most of the source data by size, so their upload records are written directly
from the downloads scan, and only their metadata and digests are joined to the projects.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.json_values import (
    variant_to_array,
    as_text,
    to_json_record,
    member,
)
from erari.functions.text import is_blank
from erari.investments.content import (
    ATTACHMENT_KEYS,
    PROJECT_KEY,
    TARGET_KEYS,
    get_attachment_text,
)
from erari.operators.reshape import with_column_evaluated_once

_METADATA_SOURCE_KEYS = {
    "file_name": "filename",
    "name": "nom",
    "attachment_id": "id",
    "attachment_code": "codi",
}


def extract_attachments(
    downloads: DataFrame, preserved_keys: Collection[str] = ()
) -> DataFrame:
    """Extract attachments from each download's ``detail`` into ``attached`` (metadata) and ``file_texts`` (content).

    Attachments without content are dropped, and the rest are numbered per target. The attachment keys
    remain in ``detail``, but their arrays are emptied unless the key is in ``preserved_keys``.
    """

    def to_metadata(file: Column) -> Column:
        file_with_size = file.withField(
            "file_chars", F.length(file.file_text).cast("bigint")
        )
        return file_with_size.withField(
            "file_sha256", F.sha2(file.file_text, 256)
        ).dropFields("file_text")

    def clear_attachment_array(key: Column, value: Column) -> Column:
        should_clear = (
            key.isin(sorted(set(ATTACHMENT_KEYS).difference(preserved_keys)))
            & variant_to_array(value).isNotNull()
        )
        return F.when(should_clear, F.parse_json(F.lit("[]"))).otherwise(value)

    columns = {
        "attached": F.transform("files", to_metadata),
        "file_texts": F.col("files.file_text"),
        "detail": F.transform_values("detail", clear_attachment_array),
    }
    files_df = with_column_evaluated_once(
        downloads,
        "files",
        F.concat(
            *(_get_target_files(target, preserved_keys) for target in TARGET_KEYS)
        ),
    )
    return files_df.withColumns(columns).drop("files", "lifted")


def upload_records(downloads: DataFrame, collection_id: str) -> DataFrame:
    """Build a portal upload record per attachment from :func:`extract_attachments`. The manifest lists which to send."""
    return downloads.select(
        "organization_id", F.inline(F.arrays_zip("attached", "file_texts"))
    ).select(
        "organization_id",
        *(
            f"attached.{name}"
            for name in ("upload_id", "file_name", "name", "description")
        ),
        F.lit(collection_id).alias("collection_id"),
        F.col("file_texts").alias("file_text"),
    )


def manifest(projects: DataFrame, collection_id: str) -> DataFrame:
    """Return one row per project attachment, with every upload record field except the file content."""
    return projects.select(*PROJECT_KEY, F.inline("attached")).withColumn(
        "collection_id", F.lit(collection_id)
    )


def _get_target_files(target: str, preserved_keys: Collection[str]) -> Column:
    def get_files_for_key(key: str) -> Column:
        files = F.coalesce(variant_to_array(F.col("detail")[key]), F.array())
        return F.transform(
            files,
            lambda file: _build_attachment_struct(
                key, file, may_be_lifted=key not in preserved_keys
            ),
        )

    def build_numbered_attachment(file: Column, position: Column) -> Column:
        download_key = ["organization_id", "file_name", F.unix_micros("fetched_at")]
        return F.struct(
            F.lit(target).alias("target"),
            (position + 1).alias("item_no"),
            file.source_key.alias("source_key"),
            *(as_text(file[name]).alias(name) for name in _METADATA_SOURCE_KEYS),
            to_json_record(id=file.attachment_id, code=file.attachment_code).alias(
                "description"
            ),
            F.concat_ws("/", *download_key, F.lit(target), position + 1).alias(
                "upload_id"
            ),
            F.replace(F.replace(file.file_text, F.lit("\r")), F.lit("\n")).alias(
                "file_text"
            ),
        )

    target_files = F.concat(*map(get_files_for_key, TARGET_KEYS[target]))
    return F.transform(
        F.filter(target_files, lambda file: ~is_blank(file.file_text)),
        build_numbered_attachment,
    )


def _build_attachment_struct(key: str, file: Column, may_be_lifted: bool) -> Column:
    return F.struct(
        F.lit(key).alias("source_key"),
        *(
            member(file, source_key).alias(name)
            for name, source_key in _METADATA_SOURCE_KEYS.items()
        ),
        get_attachment_text(file, may_be_lifted).alias("file_text"),
    )
