"""Field definitions for the portal's investment form and their mapping to source keys.

Field definitions are collected as configuration. Vocabulary terms grow with the data, so they stay in Spark.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, Row

from erari.functions.literals import typed_literal
from erari.sources.inputs import Inputs
from erari.sources.lookups import invert_keep_first, collect_settings_rows

VOCABULARY = "vocabulary_options"
LOCALIZED = "localized_string"
DATE = "date"
PLUGIN = "plugin"

# Fields that do not map to a single source key.
TYPE_LABEL_UID = "tipus-projecte-tipus-concatenation"
RESERVED_UIDS = ("gallery", "documents", "budget", TYPE_LABEL_UID)

_FIELD_LIST_SCHEMA = """array<struct<
    uid string, source_key string, field_type string, vocabulary_id string, is_multiple boolean,
    is_table boolean, column_types map<string,string>, column_vocabularies map<string,string>
>>"""


@dataclass(frozen=True)
class Field:
    uid: str
    source_key: str
    field_type: str
    vocabulary_id: str | None
    is_multiple: bool
    is_table: bool
    column_types: dict[str, str | None]
    column_vocabularies: dict[str, str | None]

    @classmethod
    def from_definition(
        cls, row: Row, source_key: str, use_data_source: bool
    ) -> "Field":
        columns = [
            column
            for column in row.table_columns or []
            if column and column.id is not None
        ]

        def get_vocabulary_id(column: Row) -> str | None:
            data_source_ids = (
                re.findall(r"\d+$", column.data_source or "") if use_data_source else []
            )
            return next(iter(data_source_ids or row.vocabulary_ids or []), None)

        return cls(
            uid=row.uid,
            source_key=source_key,
            field_type=row.field_type,
            vocabulary_id=row.vocabulary_id,
            is_multiple=row.vocabulary_type == "multiple_select",
            is_table=row.plugin_type == "table",
            column_types={column.id: column.column_type for column in columns},
            column_vocabularies={
                column.id: get_vocabulary_id(column) for column in columns
            },
        )


@dataclass(frozen=True)
class Form:
    """The fields mapped to a source key, and the uids of the unmapped fields."""

    fields: tuple[Field, ...]
    unmapped_uids: tuple[str, ...]

    @classmethod
    def read(cls, inputs: Inputs) -> "Form":
        key_by_uid = invert_keep_first(inputs.lookups.source_keys)
        use_data_source = inputs.corrections.column_vocabularies
        rows = collect_settings_rows(
            inputs.table("custom_fields").drop("vocabulary_terms"), "custom_fields"
        )
        rows = sorted(
            (row for row in rows if row.uid not in RESERVED_UIDS),
            key=lambda row: row.uid,
        )
        return cls(
            tuple(
                Field.from_definition(row, key_by_uid[row.uid], use_data_source)
                for row in rows
                if row.uid in key_by_uid
            ),
            tuple(row.uid for row in rows if row.uid not in key_by_uid),
        )

    @property
    def plain_fields(self) -> list[Field]:
        return [
            field
            for field in self.fields
            if field.field_type not in (VOCABULARY, PLUGIN)
        ]

    @property
    def date_fields(self) -> list[Field]:
        return [field for field in self.fields if field.field_type == DATE]

    @property
    def vocabulary_fields(self) -> list[Field]:
        return [field for field in self.fields if field.field_type == VOCABULARY]

    @property
    def table_fields(self) -> list[Field]:
        """Table fields with configured columns. Values of other plugin fields pass through unchanged."""
        return [field for field in self.fields if field.is_table and field.column_types]


def source_keys(fields: Sequence[Field]) -> list[str]:
    return [field.source_key for field in fields]


def build_fields_literal(fields: Sequence[Field]) -> Column:
    """Return the fields as one array-of-structs literal, so the query plan does not grow with the form."""
    return typed_literal([asdict(field) for field in fields], _FIELD_LIST_SCHEMA)
