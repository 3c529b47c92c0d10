"""Construction of each project's JSON document for the portal.

Plain fields are written directly from the content. Only values that need an id or URL lookup
(terms, table rows and attachments) are processed as separate items and joined back.
"""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.json_values import (
    variant_to_array,
    as_string,
    as_text,
    is_number,
    build_json_array,
    to_json_record,
    member,
    parsed,
    parse_json_strict,
)
from erari.functions.text import is_blank, empty_if_null
from erari.investments.content import DOCUMENTS, GALLERY, PROJECT_KEY, value
from erari.investments.fields import normalize_plain_field, table_cells, term_links
from erari.investments.form import (
    DATE,
    LOCALIZED,
    PLUGIN,
    TYPE_LABEL_UID,
    VOCABULARY,
    Form,
    build_fields_literal,
)
from erari.investments.vocabularies import BY_EXTERNAL_ID, TERM_KEY
from erari.operators.reshape import union_all, with_column_evaluated_once

# The keys whose values are concatenated into a project's type label.
_TYPE_KEYS = ("tipus_projecte", "tipus")
# The schema of the portal's upload response, and the join key linking a response to its attachment.
UPLOAD_RESPONSE_FIELDS = {
    "file_name": "string",
    "url": "string",
    "human_readable_url": "string",
    "file_size": "bigint",
}
ATTACHMENT_KEY = (*PROJECT_KEY, "target", "item_no")

EMPTY_TEMPLATE = "{}"


def term_uses(projects: DataFrame, form: Form, custom_fields: DataFrame) -> DataFrame:
    """Union vocabulary selections and table cells into a common schema, distinguished by ``is_cell``."""
    links = term_links(projects, form, custom_fields).withColumnRenamed(
        "source_name", "text_value"
    )
    cells = table_cells(projects, form, custom_fields).withColumnRenamed(
        "row_no", "item_no"
    )
    return union_all(
        [
            links.withColumn("is_cell", F.lit(False)),
            cells.withColumn("is_cell", F.lit(True)),
        ]
    )


def with_placeholder_url(attachments: DataFrame) -> DataFrame:
    """Add a placeholder ``url`` from each file's manifest digest, for documents to reference until it is uploaded."""
    return attachments.withColumn("url", F.concat(F.lit("sha256:"), "file_sha256"))


def join_upload_responses(attachments: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join ``UPLOAD_RESPONSE_FIELDS`` to the manifest, using one response with a non-blank URL per attachment."""
    response = F.struct(
        *(
            F.col(name).try_cast(data_type).alias(name)
            for name, data_type in UPLOAD_RESPONSE_FIELDS.items()
        )
    )
    deduplicated = (
        responses.filter(~is_blank("url"))
        .groupBy(*ATTACHMENT_KEY)
        .agg(F.max(response).alias("answer"))
    )
    return attachments.join(deduplicated, list(ATTACHMENT_KEY), "left").select(
        *ATTACHMENT_KEY, "name", "answer.*"
    )


def select_public_codes(projects: DataFrame) -> DataFrame:
    """Select the :func:`build_project_documents` columns that determine a project's action, without building documents."""
    return projects.select(
        *PROJECT_KEY, _get_public_code().alias("external_id"), "listed_at"
    )


def build_project_documents(
    projects: DataFrame,
    form: Form,
    term_usages: DataFrame,
    created_terms: DataFrame,
    attachments: DataFrame,
    template: str = EMPTY_TEMPLATE,
) -> DataFrame:
    """Build one ``document`` per project by merging its attributes into ``data.attributes`` of the JSON ``template``.

    ``term_usages`` is the output of :func:`term_uses`, ``created_terms`` supplies ids for terms missing from the
    form, and ``attachments`` is the manifest with a ``url`` and, optionally, other ``UPLOAD_RESPONSE_FIELDS``.
    ``is_complete`` is false if a new term's id or a URL is missing. A form term with no id is written as null.
    """
    items = (
        _build_term_items(term_usages, created_terms)
        .unionByName(_build_attachment_items(attachments))
        .groupBy(*PROJECT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("uid", "item_no", "json"))).alias(
                "items"
            ),
            F.max("is_pending").alias("is_pending"),
        )
    )
    gallery = _get_field_items(F.lit(GALLERY))
    documents = _get_field_items(F.lit(DOCUMENTS))
    builtin_attributes = {
        "external_id": F.col("external_id").cast("variant"),
        "title_translations": _localize(F.col("title")),
        GALLERY: F.parse_json(build_json_array(gallery)),
        DOCUMENTS: parse_json_strict(build_json_array(documents), "variant"),
        TYPE_LABEL_UID: _localize(F.col("type_label")),
    }
    fields = build_fields_literal(
        [field for field in form.fields if field.uid not in builtin_attributes]
    )
    prefix, suffix = _split_template(
        template, [*builtin_attributes, *(field.uid for field in form.fields)]
    )
    attributes = F.map_concat(
        F.map_from_arrays(fields.uid, F.transform(fields, _build_attribute)),
        F.map_from_arrays(
            F.lit(list(builtin_attributes)), F.array(*builtin_attributes.values())
        ),
    )
    return (
        projects.join(items, list(PROJECT_KEY), "left")
        .withColumns(
            {
                "items": F.coalesce("items", F.array()),
                "external_id": _get_public_code(),
                "title": as_string(value("nom_projecte")),
                "type_label": F.concat_ws(
                    " - ", *(empty_if_null(as_string(value(key))) for key in _TYPE_KEYS)
                ),
            }
        )
        .select(
            *PROJECT_KEY,
            "external_id",
            "title",
            "type_label",
            F.size(gallery).cast("bigint").alias("gallery_files"),
            F.size(documents).cast("bigint").alias("document_files"),
            F.concat(
                F.lit(prefix), F.substr(F.to_json(attributes), F.lit(2)), F.lit(suffix)
            ).alias("document"),
            "listed_at",
            (~F.col("is_pending").eqNullSafe(True)).alias("is_complete"),
        )
    )


def summarize_request_bodies(bodies: DataFrame) -> DataFrame:
    """Return each project's JSON ``body`` with the external id, budget, URLs and total document size extracted from it."""

    def get_array_attribute(attribute: str, element_type: str) -> Column:
        return member(F.col("attributes"), attribute).try_cast(f"array<{element_type}>")

    documents = get_array_attribute(
        DOCUMENTS, "struct<human_readable_url string, file_size bigint>"
    )
    sizes = F.array_compact(documents.file_size)
    return with_column_evaluated_once(
        bodies, "attributes", member(parsed("body"), "data.attributes")
    ).select(
        *PROJECT_KEY,
        *(
            as_text(member(F.col("attributes"), name)).alias(name)
            for name in ("external_id", "budget")
        ),
        F.concat_ws(",", get_array_attribute(GALLERY, "string")).alias("gallery_urls"),
        F.concat_ws(",", documents.human_readable_url).alias("document_links"),
        F.aggregate(
            sizes, F.lit(0).cast("bigint"), lambda total, size: total + size
        ).alias("document_size"),
        "body",
    )


def _split_template(template: str, overridden_keys: Collection[str]) -> tuple[str, str]:
    """Split the template into the JSON before the attribute insertion point and the JSON after the attributes object."""
    envelope = json.loads(template)
    sentinel = "\0 further attributes"
    data = envelope["data"] = envelope.get("data") or {}
    preserved = {
        name: attribute
        for name, attribute in (data.get("attributes") or {}).items()
        if name not in overridden_keys
    }
    data["attributes"] = preserved | {sentinel: 0}
    prefix, _, suffix = json.dumps(envelope, separators=(",", ":")).partition(
        f"{json.dumps(sentinel)}:0}}"
    )
    return prefix, suffix


def _get_public_code() -> Column:
    return as_text(value("codi"))


def _get_field_items(uid: Column) -> Column:
    return F.filter("items", lambda item: item.uid == uid).json


def _localize(text: Column) -> Column:
    return F.to_variant_object(F.struct(text.alias("ca")))


def _build_attribute(field: Column) -> Column:
    """Build the document attribute value for a form field."""
    source_value = F.col("content")[field.source_key]
    items = _get_field_items(field.uid)
    items_array = parse_json_strict(build_json_array(items), "variant")
    text = normalize_plain_field(field.uid, field.field_type, as_string(source_value))
    plain_value = F.when(
        (field.field_type != DATE) & is_number(source_value), source_value
    ).otherwise(text.cast("variant"))
    return (
        F.when(
            field.is_table & (F.size(field.column_types) > 0),
            F.when(variant_to_array(source_value).isNotNull(), items_array),
        )
        .when((field.field_type == VOCABULARY) & field.is_multiple, items_array)
        .when(
            field.field_type == VOCABULARY,
            parse_json_strict(F.get(items, 0), "variant"),
        )
        .when(field.field_type == PLUGIN, source_value)
        .when(field.field_type == LOCALIZED, _localize(plain_value))
        .otherwise(plain_value)
    )


def _build_term_items(term_usages: DataFrame, created_terms: DataFrame) -> DataFrame:
    """Build one JSON value per vocabulary selection and one JSON object per table row."""
    is_matched = F.col("is_matched")
    is_cell = F.col("is_cell")
    term_id = F.when(is_matched, F.col("term_id")).otherwise(F.col("created_id"))
    # The portal expects multiple-choice ids as strings and all other ids as numbers.
    id_as_string = F.when(
        ~is_cell & (F.col("matched_by") == BY_EXTERNAL_ID), term_id.cast("string")
    )
    candidates = (
        id_as_string,
        term_id,
        F.col("number_value"),
        F.when(~is_matched, F.col("text_value")),
    )
    resolved = term_usages.join(
        created_terms.withColumnRenamed("term_id", "created_id"), list(TERM_KEY), "left"
    ).withColumns(
        {
            "value": F.coalesce(
                *(candidate.cast("variant") for candidate in candidates),
                F.parse_json(F.lit("null")),
            ),
            "is_pending": ~is_matched
            & term_id.isNull()
            & F.isnotnull("vocabulary_id")
            & F.isnotnull("term_key"),
        }
    )
    item_key = [*PROJECT_KEY, "uid", "item_no"]
    cells = F.collect_list(
        F.when(F.isnotnull("column_id"), F.struct("column_id", "value"))
    )
    table_rows = (
        resolved.filter(is_cell)
        .groupBy(*item_key)
        .agg(
            F.max("is_pending").alias("is_pending"),
            F.to_variant_object(F.map_from_entries(cells)).alias("value"),
        )
    )
    all_items = union_all([resolved.filter(~is_cell), table_rows])
    return all_items.select(*item_key, "is_pending", F.to_json("value").alias("json"))


def _build_attachment_items(attachments: DataFrame) -> DataFrame:
    """Build each attachment's JSON: a URL for gallery items, or the name and upload response fields for documents."""
    url_json = F.to_json(F.col("url").cast("variant"))
    response_columns = {
        name: F.col(name)
        for name in UPLOAD_RESPONSE_FIELDS
        if name in attachments.columns
    }
    document_json = to_json_record(**response_columns, nom=F.col("name"))
    return attachments.select(
        *PROJECT_KEY,
        F.col("target").alias("uid"),
        "item_no",
        F.isnull("url").alias("is_pending"),
        F.when(F.col("target") == GALLERY, url_json)
        .otherwise(document_json)
        .alias("json"),
    )
