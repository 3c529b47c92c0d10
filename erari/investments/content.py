"""Parsing of the source's project index and detail files.

A project's *content* is the object in the latest download of its detail file, overridden by the
extra keys of its last index entry. It is stored as a map from JSON key to value, so missing keys can
be distinguished from null values.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.json_values import (
    variant_to_array,
    as_number,
    variant_to_map,
    as_string,
    as_text,
    member,
    parsed,
    parse_large_json,
    parse_json_strict,
)
from erari.operators.reshape import with_column_evaluated_once
from erari.sources.downloads import FILE_KEY
from erari.sources.inputs import Inputs
from erari.workspace import MAX_BROADCAST_BYTES, materialize_with_metrics

PROJECT_KEY = ("organization_id", "project_id")

# Payload paths for the source's two API versions, and the keys for which only the index is authoritative.
ENTRIES_PATH = "items[0].llistaobres2"
NEW_DETAIL_PATH = "items[0].detallobrainv[0]"
NEW_SUFFIX = "-new.json"
OLD_DETAIL_PATH = "items[0].detallobre2[0]"
OLD_SUFFIX = ".json"
EXTRA_KEYS = ("element", "import", "nom_servei_gestor", "tipus", "tipus_projecte")

GALLERY, DOCUMENTS = "gallery", "documents"
# The source arrays that feed each of the portal's two collections, in order, and the key holding each file's content.
TARGET_KEYS = {
    GALLERY: ("imagen_principal", "imagenes_i_documents", "imagenes"),
    DOCUMENTS: ("documents",),
}
ATTACHMENT_KEYS = tuple(key for keys in TARGET_KEYS.values() for key in keys)
_ATTACHMENT_CONTENT_KEY = "content"

# An index too large for a single variant is parsed as one variant per entry.
_INDEX_SCHEMA = "struct<items: array<struct<llistaobres2: array<variant>>>>"
# Above this size, attachment content is extracted from the raw JSON so that the rest fits in a single variant.
_LARGEST_WHOLE_DOWNLOAD = 32 << 20

KeyPredicate = Callable[[Column], Column]


def value(key: str) -> Column:
    """Return the value for ``key`` in the ``content`` map."""
    return F.col("content")[key]


def explode_index_entries(index: DataFrame) -> DataFrame:
    """Explode index documents into one row per entry. A document with no entries yields one row with a null ``position``."""
    entry = F.col("entry")
    large_index_entries = F.get(
        parse_json_strict("raw_json", _INDEX_SCHEMA)["items"], 0
    ).llistaobres2
    entries_array = F.coalesce(
        variant_to_array(member(parsed("raw_json"), ENTRIES_PATH)), large_index_entries
    )
    entries = (
        with_column_evaluated_once(index, "entries", entries_array)
        .withColumn("readable", F.col("entries").isNotNull())
        .select("*", F.posexplode_outer("entries").alias("position", "element"))
        .withColumn("entry", variant_to_map(F.col("element")))
    )
    return with_column_evaluated_once(
        entries, "project_id", as_text(entry["id"])
    ).select(
        *PROJECT_KEY,
        "document_id",
        "readable",
        "position",
        as_text(entry["codi"]).alias("code"),
        F.concat(
            "project_id", F.when(F.col("new_api"), NEW_SUFFIX).otherwise(OLD_SUFFIX)
        ).alias("file_name"),
        F.map_filter(entry, lambda key, _: key.isin(*EXTRA_KEYS)).alias("extras"),
    )


def get_listed_projects(entries: DataFrame) -> DataFrame:
    """Deduplicate index entries by project, keeping the last. ``listed_at`` is that entry's position in the index."""
    return (
        entries.dropna(subset=["project_id"])
        .withColumn("listed_at", F.struct("document_id", "position"))
        .groupBy(*PROJECT_KEY)
        .agg(
            F.count("*").alias("entries"),
            F.max_by(
                F.struct("listed_at", "code", "file_name", "extras"), "listed_at"
            ).alias("last"),
        )
        .select(*PROJECT_KEY, "entries", "last.*")
    )


def flatten_listed_projects(projects: DataFrame) -> DataFrame:
    """Flatten the output of :func:`get_listed_projects`. ``present_keys`` distinguishes missing extras from null ones."""
    extras = F.col("extras")
    present_keys = (F.when(F.map_contains_key(extras, key), key) for key in EXTRA_KEYS)
    return projects.select(
        *PROJECT_KEY,
        F.col("code").alias("external_id"),
        "entries",
        *(
            (
                as_number(extras[key]).alias("import_value")
                if key == "import"
                else as_string(extras[key]).alias(key)
            )
            for key in EXTRA_KEYS
        ),
        F.concat_ws(",", *present_keys).alias("present_keys"),
        F.col("file_name").alias("detail_file"),
    )


def parse_details(
    details: DataFrame,
    key_predicate: KeyPredicate | None = None,
    preserved_keys: Collection[str] = (),
) -> DataFrame:
    """Replace each download's raw JSON with a ``detail`` map filtered by ``key_predicate``; null if unparseable.

    Attachments make up most of a download, and dropping them here keeps them out of every shuffle.
    For oversized downloads, attachment content not under ``preserved_keys`` is moved to ``lifted``;
    :func:`get_attachment_text` handles both cases. No other behavior depends on the download size.
    """

    def get_detail(document: Column) -> Column:
        is_new_api = F.col("file_name").endswith(NEW_SUFFIX)
        return F.when(is_new_api, member(document, NEW_DETAIL_PATH)).otherwise(
            member(document, OLD_DETAIL_PATH)
        )

    def get_attachments(document: Column) -> Column:
        arrays = (
            variant_to_array(member(get_detail(document), key))
            for key in ATTACHMENT_KEYS
            if key not in preserved_keys
        )
        return F.flatten(
            F.array_compact(F.array(F.array().cast("array<variant>"), *arrays))
        )

    raw_json = F.col("raw_json")
    parsed_regular = F.struct(
        parsed(raw_json).alias("document"),
        F.lit(None).cast("array<string>").alias("lifted"),
    )
    parsed_large = F.when(
        F.octet_length(raw_json) > _LARGEST_WHOLE_DOWNLOAD,
        parse_large_json(raw_json, _ATTACHMENT_CONTENT_KEY, get_attachments),
    )
    detail = variant_to_map(get_detail(F.col("document")))
    if key_predicate:
        detail = F.map_filter(detail, lambda key, _: key_predicate(key))
    documents = details.select(
        "*", F.inline(F.array(parsed_large.otherwise(parsed_regular)))
    ).drop("raw_json")
    return with_column_evaluated_once(documents, "detail", detail).drop("document")


def get_attachment_text(file: Column, may_be_lifted: bool) -> Column:
    """Return the content of an attachment parsed by :func:`parse_details`, or null if it is not a string."""
    inline_value = as_string(member(file, _ATTACHMENT_CONTENT_KEY))
    return (
        F.nvl2("lifted", F.get("lifted", inline_value.try_cast("int")), inline_value)
        if may_be_lifted
        else inline_value
    )


def prune_superseded_downloads(details: DataFrame) -> DataFrame:
    """Drop superseded downloads if possible without shuffling their JSON. :func:`get_latest_downloads` drops the rest."""
    latest_fetched_at = F.col("newest")
    refetched, metrics = materialize_with_metrics(
        details.groupBy(*FILE_KEY)
        .agg(F.min("fetched_at").alias("oldest"), F.max("fetched_at").alias("newest"))
        .filter(F.col("oldest") < latest_fetched_at)
        .select(F.struct(*FILE_KEY).alias("file"), latest_fetched_at),
        size=F.sum(F.octet_length("file.file_name") + 64),
    )
    if not metrics["size"] or metrics["size"] > MAX_BROADCAST_BYTES:
        return details
    is_superseded = (F.struct(*FILE_KEY) == F.col("file")) & (
        F.col("fetched_at") < latest_fetched_at
    )
    return details.join(F.broadcast(refetched), is_superseded, "left_anti")


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest download of each file, even if it is unparseable."""
    value_columns = (name for name in downloads.columns if name not in FILE_KEY)
    return downloads.groupBy(*FILE_KEY).agg(
        *(F.max_by(name, "fetched_at").alias(name) for name in value_columns)
    )


def get_latest_details(details: DataFrame, key_predicate: KeyPredicate) -> DataFrame:
    """Return the latest download of each file, with ``detail`` filtered by ``key_predicate``."""
    return get_latest_downloads(
        parse_details(prune_superseded_downloads(details), key_predicate).drop("lifted")
    )


def join_detail_files(
    listed_projects: DataFrame, latest_details: DataFrame, how: str = "full"
) -> DataFrame:
    """Join listed projects to their detail files, populating ``content`` where the file exists and is parseable.

    Unlisted files have a null ``project_id``, and projects with no download have a null ``fetched_at``.
    """
    detail_without_extras = F.map_filter(
        "detail", lambda key, _: ~F.map_contains_key("extras", key)
    )
    joined = listed_projects.select(
        *PROJECT_KEY, "listed_at", "file_name", "extras"
    ).join(latest_details, list(FILE_KEY), how)
    return with_column_evaluated_once(
        joined, "content", F.map_concat(detail_without_extras, "extras")
    ).drop("detail", "extras")


def load_projects_by_key_predicate(
    inputs: Inputs, key_predicate: KeyPredicate
) -> DataFrame:
    """Load listed projects with a parseable detail file, keeping at least the content keys matching ``key_predicate``."""
    listed_projects = get_listed_projects(
        explode_index_entries(inputs.table("investment_index"))
    )
    latest_details = get_latest_details(
        inputs.table("investment_details"), key_predicate
    )
    return join_detail_files(
        listed_projects, latest_details.filter(F.col("detail").isNotNull()), "inner"
    )


def load_projects_with_keys(inputs: Inputs, keys: Collection[str]) -> DataFrame:
    """Load projects like :func:`load_projects_by_key_predicate`, using an explicit list of keys."""
    return load_projects_by_key_predicate(inputs, lambda key: key.isin(list(keys)))
