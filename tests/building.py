"""Builders for small test input folders. All data is synthetic."""

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erari.sources.schemas import BUDGET_HEADERS, INVOICE_HEADERS, SCHEMAS
from tests.comparing import Record

_ID_COLUMNS = {
    "row_id",
    "file_id",
    "document_id",
    "category_id",
    "stored_id",
    "entry_id",
    "booking_id",
}

PLACES = [
    {
        "place_id": i,
        "slug": f"town-{i}",
        "province_id": 10 + i % 2,
        "autonomous_region_id": 20 + i // 4,
    }
    for i in (1, 2, 3, 4)
]
POPULATIONS = [
    {"place_id": place_id, "census_year": year, "population": 1000 * place_id}
    for place_id in (1, 2)
    for year in (2024, 2025, 2026)
]
_SOURCE_KEYS = (
    "nom_projecte tipus estat estats zones wkt data_inici import financament tasques any_pla mapa documents imagenes"
).split()
_LOOKUP_LISTS = {
    "category": [
        ("Deute públic", "9"),
        ("Enllumenat", "10"),
        ("Ingressos, genèrics", "16"),
    ],
    "quote_repair": [('"Can Roca"', "Can Roca"), ('"Sol, lluna"', "Sol, lluna")],
    "source_key": [
        *((key, key.replace("_", "-")) for key in _SOURCE_KEYS),
        ("titol_antic", "nom-projecte"),
    ],
}
LOOKUP_ENTRIES = [
    {"list_name": name, "source_text": source, "target_text": target}
    for name, pairs in _LOOKUP_LISTS.items()
    for source, target in pairs
]


def term(
    term_id: int | None,
    external_id: str | None,
    name: str | None,
    catalan_name: str | None = None,
) -> Record:
    return {
        "id": term_id,
        "external_id": external_id,
        "name": name,
        "name_translations": {"ca": catalan_name},
    }


_STATES = [
    term(11, "5", "Creat"),
    term(12, "10", "Obres", "En obres"),
    term(13, "10", "En obres"),
]
CUSTOM_FIELDS = [
    {"uid": "nom-projecte", "field_type": "localized_string"},
    {"uid": "wkt", "field_type": "string"},
    {"uid": "import", "field_type": "numeric"},
    {"uid": "data-inici", "field_type": "date"},
    {"uid": "sense-origen", "field_type": "string"},
    {"uid": "documents", "field_type": "source"},
    {"uid": "mapa", "field_type": "plugin", "plugin_type": "map"},
    {
        "uid": "tasques",
        "field_type": "plugin",
        "plugin_type": "table",
        "table_columns": [],
    },
    {
        "uid": "estat",
        "field_type": "vocabulary_options",
        "vocabulary_id": "7",
        "vocabulary_terms": _STATES,
    },
    {"uid": "any-pla", "field_type": "vocabulary_options", "vocabulary_id": "6"},
    {
        "uid": "tipus",
        "field_type": "vocabulary_options",
        "vocabulary_id": "8",
        "vocabulary_terms": [
            term(21, None, "Via"),
            term(None, None, "Parc"),
            term(22, None, "Parc"),
        ],
    },
    {
        "uid": "zones",
        "field_type": "vocabulary_options",
        "vocabulary_id": "9",
        "vocabulary_type": "multiple_select",
        "vocabulary_terms": [
            term(31, "Z1", "Centre"),
            term(32, None, "Port"),
            term(33, "Z1", "Centre vell"),
        ],
    },
    {
        "uid": "estats",
        "field_type": "plugin",
        "plugin_type": "table",
        "table_columns": [
            {
                "id": "nom",
                "column_type": "vocabulary",
                "data_source": "/vocabularies/99",
            },
            {"id": "data", "column_type": "date"},
            {"id": "ordre", "column_type": "integer"},
        ],
        "vocabulary_ids": ["7", "8"],
        "vocabulary_terms": _STATES,
    },
    {
        "uid": "financament",
        "field_type": "plugin",
        "plugin_type": "table",
        "table_columns": [
            {"id": "font", "column_type": "vocabulary"},
            {"id": "import", "column_type": None},
        ],
        "vocabulary_ids": [],
        "vocabulary_terms": [term(41, "F1", "Propi")],
    },
]


def write_table(
    path: Path, table_name: str, rows: Sequence[Record], first_id: int = 1
) -> None:
    """Write rows with an input table's schema. Missing columns are null, and missing IDs are assigned sequentially."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    if schema.names[0] in _ID_COLUMNS:
        rows = [
            {schema.names[0]: row_id, **row}
            for row_id, row in enumerate(rows, first_id)
        ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(folder: Path, **tables: Sequence[Record]) -> str:
    """Write all input tables. Those not provided use the default dimension data above, or are empty."""
    defaults = {
        "places": PLACES,
        "populations": POPULATIONS,
        "lookup_entries": LOOKUP_ENTRIES,
        "custom_fields": CUSTOM_FIELDS,
    }
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet", name, {**defaults, **tables}.get(name, [])
        )
    return str(folder)


def read_table(folder: str, table_name: str) -> list[Record]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def utc_timestamp(month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(2026, month, day, hour, tzinfo=UTC)


def budget_row(**overrides) -> Record:
    """Build a budget row that defaults to a planned street lighting expense."""
    return {
        "organization_id": 1,
        "file_year": 2025,
        "tippartida": "Despeses",
        "anyacum": str(overrides.get("file_year", 2025)),
        "desacum": "Presupuesto Inicial",
        "programa": "1651-Enllumenat",
        "subprograma": "16511-Enllumenat viari",
        "prjnom": "1651105-001-Fanals",
        "parclsfun_grp": "Enllumenat",
        "parcapitol": "2-Despeses corrents",
        "parclseco_2d": "22-Material",
        "parclseco_3d": "221-Subministraments",
        "parclseco": "22100-Energia",
        "parclsfun_1d": "1-Serveis",
        "parclsfun_2d": "16-Benestar",
        "parclsfun": "165-Enllumenat",
        "impassig_v3": "100",
        "impassig_v4": "90",
        **overrides,
    }


def invoice_row(**overrides) -> Record:
    return {
        "organization_id": 1,
        "received_at": utc_timestamp(3),
        "data_fra": "5-FEBR.-2026",
        "data_pagament": "20-FEB-2026",
        "estat_fra": "Pagada",
        "import_fra": "100,50",
        "nif_prov": "B1",
        "nom_prov": "Llums, S.L.",
        "concepte_fra": "Energia",
        **overrides,
    }


def plan_node(
    node_id: str | None, parent_id: str | None, level: str | None, **overrides
) -> Record:
    node = {
        "id": node_id,
        "id_parent": parent_id,
        "nivell": level,
        "nom": f"Node {node_id}",
        "codi_tipus": "EIX",
    }
    return {
        "organization_id": 1,
        "plan_name": "agenda_1",
        "es_fulla": "0",
        "progres": "10",
        **node,
        **overrides,
    }


def download(
    name: str, content: str | bytes, month: int = 1, organization: int = 1, **overrides
) -> Record:
    if isinstance(content, str):
        content = content.encode("utf-8" if name.startswith("debt") else "latin-1")
    return {
        "organization_id": organization,
        "file_name": name,
        "fetched_at": utc_timestamp(month),
        "raw_bytes": content,
        **overrides,
    }


def _to_csv(headers: dict[str, str], rows: Iterable[Record]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [headers.values(), *(map(row.get, headers) for row in rows)]
    )
    return buffer.getvalue()


def budget_csv(*rows: Record) -> str:
    return _to_csv(BUDGET_HEADERS, rows)


def invoice_csv(*rows: Record) -> str:
    return _to_csv(INVOICE_HEADERS, rows)


def index_document(
    *entries: object, organization: int = 1, new_api: bool = True
) -> Record:
    raw_json = json.dumps({"items": [{"llistaobres2": list(entries)}]})
    return {"organization_id": organization, "new_api": new_api, "raw_json": raw_json}


def detail_file(
    name: str, detail: object, month: int = 1, organization: int = 1
) -> Record:
    raw_json = json.dumps(
        {
            "items": [
                {
                    "detallobrainv" if name.endswith("-new.json") else "detallobre2": [
                        detail
                    ]
                }
            ]
        }
    )
    return {
        "file_name": name,
        "organization_id": organization,
        "fetched_at": utc_timestamp(month),
        "raw_json": raw_json,
    }


def truncate_document(document: Record) -> Record:
    """Return a copy of the document with its JSON truncated, to simulate a malformed download."""
    return {**document, "raw_json": document["raw_json"][:-3]}
