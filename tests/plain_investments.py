"""Pure Python, per-project reference implementation of the investment rules, used to verify the Spark jobs."""

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from operator import itemgetter

from tests.building import read_table
from tests.comparing import Record, grouped
from tests.plain_csv import amount, strip

EXTRA_KEYS = ("element", "import", "nom_servei_gestor", "tipus", "tipus_projecte")
_RESERVED_FIELDS = (
    "gallery",
    "documents",
    "budget",
    "tipus-projecte-tipus-concatenation",
)


def string(value: object) -> str | None:
    return value if isinstance(value, str) else None


def to_float(value: object) -> float | None:
    return float(value) if isinstance(value, Decimal) else None


def text(value: object) -> str | None:
    return f"{value.normalize():f}" if isinstance(value, Decimal) else string(value)


def to_money(value: object) -> Decimal:
    return amount(text(value))


def to_dict_list(value: object) -> list[dict]:
    return (
        [element if isinstance(element, dict) else {} for element in value]
        if isinstance(value, list)
        else []
    )


def day(value: object) -> date | None:
    date_str = strip(string(value))
    iso = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)(?:T.*)?", date_str)
    dmy = re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})", date_str)
    try:
        return (
            date(*map(int, iso.groups() if iso else reversed(dmy.groups())))
            if iso or dmy
            else None
        )
    except ValueError:
        return None


def to_iso_date(value: object) -> str | None:
    if not strip(string(value)):
        return string(value)
    return day(value) and day(value).isoformat()


def get_json_path(raw_json: str, expected_type: type, *path: str | int):
    try:
        value = json.loads(raw_json, parse_float=Decimal, parse_int=Decimal)
        for segment in ("items", 0, *path):
            value = value[segment]
    except (ValueError, LookupError, TypeError):
        return None
    return value if isinstance(value, expected_type) else None


def parse_detail(file: Record) -> dict | None:
    return get_json_path(
        file["raw_json"],
        dict,
        "detallobrainv" if file["file_name"].endswith("-new.json") else "detallobre2",
        0,
    )


@dataclass
class Project:
    organization: int
    id: str
    entry: dict
    entries: int
    place: int
    file_name: str
    content: dict | None = None

    @property
    def key(self) -> Record:
        return {"organization_id": self.organization, "project_id": self.id}

    def get(self, key: str) -> object:
        return self.content.get(key)


class Source:
    def __init__(self, folder: str):
        self.index = sorted(
            read_table(folder, "investment_index"),
            key=lambda document: document["document_id"],
        )
        self.entries = []
        for document in self.index:
            document["entries"] = get_json_path(
                document["raw_json"], list, "llistaobres2"
            )
            self.entries += [
                (document, entry) for entry in to_dict_list(document["entries"])
            ]
        files = sorted(
            read_table(folder, "investment_details"),
            key=lambda file: file["fetched_at"],
        )
        self.details = {
            (file["organization_id"], file["file_name"]): parse_detail(file)
            for file in files
        }
        self.listed = list(self._listed())
        self.projects = [
            project for project in self.listed if project.content is not None
        ]
        self.stored = [
            row
            for row in read_table(folder, "stored_projects")
            if row["plan_name"] is None
        ]
        lookups = sorted(
            read_table(folder, "lookup_entries"), key=lambda entry: -entry["entry_id"]
        )
        mapping = [
            (entry["target_text"], entry["source_text"])
            for entry in lookups
            if entry["list_name"] == "source_key"
        ]
        self.known_keys = {key for _, key in mapping}
        self.fields = [
            {**field, "key": dict(mapping)[field["uid"]]}
            for field in read_table(folder, "custom_fields")
            if field["uid"] in dict(mapping) and field["uid"] not in _RESERVED_FIELDS
        ]

    def _listed(self) -> Iterator[Project]:
        entries_by_id = grouped(
            enumerate(self.entries),
            lambda item: (item[1][0]["organization_id"], text(item[1][1].get("id"))),
        )
        for (organization, project_id), occurrences in entries_by_id.items():
            position, (document, entry) = occurrences[-1]
            if project_id is not None:
                file_name = project_id + (
                    "-new.json" if document["new_api"] else ".json"
                )
                project = Project(
                    organization,
                    project_id,
                    entry,
                    len(occurrences),
                    position,
                    file_name,
                )
                if (detail := self.details.get((organization, file_name))) is not None:
                    project.content = detail | {
                        key: entry[key] for key in EXTRA_KEYS if key in entry
                    }
                yield project

    def field_values(self) -> Iterator[Record]:
        for project in self.projects:
            for field in self.fields:
                field_type = field["field_type"]
                value = project.get(field["key"])
                if (field["uid"], value) == ("wkt", "POINT( )"):
                    value = None
                if field_type not in ("vocabulary_options", "plugin"):
                    yield project.key | {
                        "uid": field["uid"],
                        "field_type": field_type,
                        "locale": "ca" if field_type == "localized_string" else None,
                        "text_value": (
                            to_iso_date(value)
                            if field_type == "date"
                            else string(value)
                        ),
                        "number_value": (
                            None if field_type == "date" else to_float(value)
                        ),
                    }

    def term_links(self) -> Iterator[Record]:
        for project in self.projects:
            for field in (
                field
                for field in self.fields
                if field["field_type"] == "vocabulary_options"
            ):
                value = project.get(field["key"])
                if field["vocabulary_type"] == "multiple_select":
                    choices = [
                        (text(item.get("id")), text(item.get("nom")))
                        for item in to_dict_list(value)
                    ]
                    links = [
                        (key, name, _find_term_by_id(field, key))
                        for key, name in choices
                    ]
                else:
                    name = (
                        "Creat"
                        if (field["uid"], value) == ("estat", "-")
                        else text(value)
                    )
                    links = (
                        [(None, name, _find_term_by_name(field, name))]
                        if strip(name)
                        else []
                    )
                for item_no, (source_id, name, term_id) in enumerate(links, 1):
                    yield project.key | {
                        "uid": field["uid"],
                        "item_no": item_no,
                        "vocabulary_id": field["vocabulary_id"],
                        "source_id": source_id,
                        "source_name": name,
                        "term_id": term_id,
                    }

    def table_cells(self) -> Iterator[Record]:
        for project in self.projects:
            for field in (
                field for field in self.fields if field["plugin_type"] == "table"
            ):
                rows = to_dict_list(project.get(field["key"]))
                if field["uid"] == "estats":
                    rows = sorted(
                        rows,
                        key=lambda row: (
                            text(row.get("codi")) is not None,
                            text(row.get("codi")) or "",
                        ),
                    )
                    rows = [
                        row | {"nom": {"id": row.get("codi"), "nom": row.get("nom")}}
                        for row in rows
                    ]
                for row_no, row in enumerate(rows, 1):
                    for column in (
                        column
                        for column in field["table_columns"] or []
                        if column["id"] in row
                    ):
                        cell_key = {
                            "uid": field["uid"],
                            "row_no": row_no,
                            "column_id": column["id"],
                        }
                        yield project.key | cell_key | _build_cell(
                            field, column["column_type"], row[column["id"]]
                        )

    def attachments(self) -> Iterator[Record]:
        keys_by_target = {
            "gallery": ["imagen_principal", "imagenes_i_documents", "imagenes"],
            "documents": ["documents"],
        }
        for project in self.projects:
            for target, keys in keys_by_target.items():
                files = [
                    (key, file)
                    for key in keys
                    for file in to_dict_list(project.get(key))
                ]
                non_empty_files = [
                    (key, file)
                    for key, file in files
                    if strip(string(file.get("content")))
                ]
                for item_no, (key, file) in enumerate(non_empty_files, 1):
                    content = re.sub("[\r\n]", "", file["content"])
                    yield project.key | {
                        "target": target,
                        "item_no": item_no,
                        "source_key": key,
                        "file_name": text(file.get("filename")),
                        "name": text(file.get("nom")),
                        "attachment_id": text(file.get("id")),
                        "attachment_code": text(file.get("codi")),
                        "file_chars": len(content),
                        "file_sha256": hashlib.sha256(content.encode()).hexdigest(),
                    }

    def actions(self) -> Iterator[Record]:
        stored_by_code = grouped(
            self.stored, itemgetter("organization_id", "external_id")
        )
        projects_by_code = grouped(
            self.projects,
            lambda project: (project.organization, text(project.get("codi"))),
        )
        for (organization, code), candidates in projects_by_code.items():
            stored_ids = [
                row["stored_id"] for row in stored_by_code.get((organization, code), [])
            ]
            for project in candidates:
                if code is None:
                    action = "reject"
                elif any(candidate.place > project.place for candidate in candidates):
                    action = "superseded"
                else:
                    action = "update" if stored_ids else "create"
                yield project.key | {
                    "external_id": code,
                    "title": string(project.get("nom_projecte")),
                    "action": action,
                    "stored_id": min(stored_ids) if action == "update" else None,
                }

    def deletions(self) -> Iterator[Record]:
        codes = {
            (document["organization_id"], text(entry.get("codi")))
            for document, entry in self.entries
        }
        for (organization, code), rows in grouped(
            self.stored, itemgetter("organization_id", "external_id")
        ).items():
            index = [
                document["entries"]
                for document in self.index
                if document["organization_id"] == organization
            ]
            if (
                index
                and None not in index
                and (code is None or (organization, code) not in codes)
            ):
                max_id = max(row["stored_id"] for row in rows)
                yield {
                    "stored_id": max_id,
                    "organization_id": organization,
                    "external_id": code,
                    "copies": len(rows),
                }


def _find_term_by_id(field: Record, key: str | None) -> int | None:
    return next(
        (
            t["id"]
            for t in field["vocabulary_terms"] or []
            if key is not None and t["external_id"] == key
        ),
        None,
    )


def _find_term_by_name(field: Record, name: str) -> int | None:
    terms = field["vocabulary_terms"] or []
    return next(
        (
            t["id"]
            for t in terms
            if name in (t["name"], (t["name_translations"] or {}).get("ca"))
        ),
        None,
    )


def _build_cell(field: Record, column_type: str | None, value: object) -> Record:
    cell = dict.fromkeys(
        ["text_value", "number_value", "vocabulary_id", "source_id", "term_id"]
    )
    if column_type == "date":
        return cell | {"text_value": to_iso_date(value)}
    if column_type != "vocabulary":
        return cell | {"text_value": string(value), "number_value": to_float(value)}
    option = to_dict_list([value])[0]
    vocabulary_id = (field["vocabulary_ids"] or [None])[0]
    return cell | {
        "text_value": text(option.get("nom")),
        "vocabulary_id": vocabulary_id,
        "source_id": text(option.get("id")),
        "term_id": (
            None
            if vocabulary_id is None
            else _find_term_by_id(field, text(option.get("id")))
        ),
    }
