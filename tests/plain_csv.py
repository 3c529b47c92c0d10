"""Pure Python, character-by-character reference implementation of the CSV rules, used to verify the Spark jobs."""

import re
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from tests.building import read_table
from tests.comparing import Record


def strip(text: str | None) -> str:
    return (text or "").strip(" \t\n\v\f\r\0")


def cents(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def amount(text: str | None) -> Decimal:
    match = re.match(
        r"[+-]?([0-9]*\.)?[0-9]+([eE][+-]?[0-9]+)?", strip(text).replace(",", ".")
    )
    return cents(Decimal(match[0] if match else 0))


def parse(text: str) -> list[list[str | None]] | None:
    """Parse CSV text into rows, or return None if the quoting is malformed."""
    rows, row, cell, state = [], [], "", "start"
    for pos, char in enumerate(text + "\n"):
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                cell += char
        elif char == '"':
            if state == "plain":
                return None
            cell = cell + '"' * (state == "closed")
            state = "quoted"
        elif char == "\r" and text[pos + 1 : pos + 2] == "\n":
            continue
        elif char in ",\n":
            if char == "," or row or state != "start":
                row.append(cell or None)
            if char == "\n" and row:
                rows.append(row)
                row = []
            cell, state = "", "start"
        elif state == "closed":
            return None
        else:
            cell, state = cell + char, "plain"
    return None if state == "quoted" else rows


@dataclass
class Download:
    row: Record
    repairs: int = 0
    problem: str | None = None
    header: list[str | None] | None = None
    records: list[Record] | None = None

    def __getitem__(self, column: str):
        return self.row[column]

    @property
    def version(self) -> tuple:
        return self["fetched_at"], self["file_id"]

    @property
    def year(self) -> int:
        return int(self["file_name"][-8:-4])


def parse_download(row: Record, repairs: list[tuple[str, str]]) -> Download:
    file = Download(row)
    try:
        text = row["raw_bytes"].decode(
            "utf-8-sig" if row["file_name"].startswith("debt") else "latin-1"
        )
    except UnicodeDecodeError:
        return Download(row, problem="encoding")
    for malformed, replacement in (
        repairs if row["file_name"].startswith("budget") else []
    ):
        file.repairs += text.count(malformed)
        text = text.replace(malformed, replacement)
    rows = parse(text)
    if not rows:
        file.problem = "quoting" if rows is None else "empty"
    elif len({len(cells) for cells in rows}) > 1:
        file.problem = "cell_count"
    else:
        file.header = rows[0]
        file.records = [
            {name: cells[rows[0].index(name)] for name in rows[0] if name}
            for cells in rows[1:]
        ]
    return file


def downloads(folder: str, name_pattern: str = ".*") -> list[Download]:
    """Parse and validate the downloads whose file name matches the pattern, and return them oldest first."""
    entries = sorted(
        read_table(folder, "lookup_entries"), key=lambda entry: entry["entry_id"]
    )
    repairs = [
        (entry["source_text"], entry["target_text"])
        for entry in entries
        if entry["list_name"] == "quote_repair"
    ]
    rows = [
        row
        for row in read_table(folder, "source_files")
        if re.fullmatch(name_pattern, row["file_name"])
    ]
    return sorted(
        (parse_download(row, repairs) for row in rows), key=lambda file: file.version
    )


def current(folder: str, name_pattern: str = ".*") -> list[Download]:
    valid_files = [file for file in downloads(folder, name_pattern) if not file.problem]
    return list(
        {
            (file["organization_id"], file["file_name"]): file for file in valid_files
        }.values()
    )


def read_latest_records(
    folder: str, name_pattern: str, headers: dict[str, str]
) -> list[Record]:
    return [
        {
            "organization_id": file["organization_id"],
            **(
                {"file_year": file.year}
                if re.search(r"\d{4}\.csv", file["file_name"])
                else {}
            ),
            "record_no": record_no,
            "file_id": file["file_id"],
            **{column: record.get(header) for column, header in headers.items()},
        }
        for file in current(folder, name_pattern)
        for record_no, record in enumerate(file.records, 1)
    ]
