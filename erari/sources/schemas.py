"""Schema definitions for all input tables."""

from collections.abc import Iterable

# Data columns of a budget CSV file; its headers are these names in upper case.
BUDGET_AMOUNT_COLUMNS = (
    "impassig_v3",
    "impassig_v4",
    "importpartotal",
    "importprjpartotal",
    "importpardefin",
    "importprjpardefin",
)
BUDGET_COLUMNS = (
    "tippartida",
    "anyacum",
    "desacum",
    "programa",
    "subprograma",
    "prjnom",
    "parclsfun_grp",
    "parcapitol",
    "parclseco_2d",
    "parclseco_3d",
    "parclseco",
    "parclsfun_1d",
    "parclsfun_2d",
    "parclsfun",
    *BUDGET_AMOUNT_COLUMNS,
)
BUDGET_HEADERS = {name: name.upper() for name in BUDGET_COLUMNS}

# Data columns of an invoice CSV file, mapped to their headers.
INVOICE_HEADERS = {
    "data_fra": "DATA_FRA",
    "data_pagament": "DATA_PAGAMENT",
    "estat_fra": "ESTAT_FRA",
    "import_fra": "IMPORT",
    "nif_prov": "NIF_PROV",
    "nom_prov": "NOM_PROV",
    "concepte_fra": "CONCEPTE_FRA",
}
INVOICE_COLUMNS = tuple(INVOICE_HEADERS)
INVOICE_AMOUNT_COLUMNS = ("import_fra",)


def string_columns(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "budget_rows": f"row_id bigint, organization_id bigint, file_year int, {string_columns(BUDGET_COLUMNS)}",
    "invoice_rows": f"row_id bigint, organization_id bigint, received_at timestamp, {string_columns(INVOICE_COLUMNS)}",
    "invoice_bookings": "booking_id bigint, invoice_row_id bigint, economic_code string, functional_code string",
    "source_files": "file_id bigint, organization_id bigint, file_name string, fetched_at timestamp, raw_bytes binary",
    "investment_index": "document_id bigint, organization_id bigint, new_api boolean, raw_json string",
    "investment_details": "file_name string, organization_id bigint, fetched_at timestamp, raw_json string",
    "plan_nodes": """
        row_id bigint, organization_id bigint, plan_name string,
        id string, id_parent string, id_plan string, nom string, codi string, descripcio string,
        codi_tipus string, nivell string, es_fulla string, progres string,
        l_estats array<struct<codi string, nom string>>,
        l_valoracions string, nom_responsable string, nomouact string,
        l_dates array<struct<literal string, data string>>,
        l_comentaris array<struct<data string, valor string>>,
        l_trimestres array<struct<literal string, estat string, valor string>>
    """,
    "stored_categories": """
        category_id bigint, organization_id bigint, area_name string, kind string, code string,
        custom_name_translations struct<ca string, es string>
    """,
    "stored_projects": "stored_id bigint, organization_id bigint, plan_name string, external_id string, title string",
    "places": "place_id bigint, slug string, province_id bigint, autonomous_region_id bigint",
    "populations": "place_id bigint, census_year int, population int",
    "custom_fields": """
        uid string, field_type string, vocabulary_id string, vocabulary_type string, plugin_type string,
        table_columns array<struct<id string, column_type string, data_source string>>,
        vocabulary_ids array<string>,
        vocabulary_terms array<struct<id bigint, external_id string, name string, name_translations struct<ca string>>>
    """,
    "lookup_entries": "entry_id bigint, list_name string, source_text string, target_text string",
}
