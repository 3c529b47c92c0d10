"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMON_WORDS = {
    "en": "the of and to a in is it that was".split(),
    "de": "der die und in den von zu das mit ist".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key shard size kept hash copies text_key turn verdict page owner label start offset host score".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences that mix random pseudowords with the language's common words."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        pseudoword = "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else pseudoword
        words.append(
            word.capitalize() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(words)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers nulls in every column; empty, blank and long texts; duplicate rows and IDs; and unusual characters.
    """
    shared_text = prose(1, 120)
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (None, shared_text, "en", "b"),
        (None, prose(2, 60), "en", None),
        (None, None, None, None),
        (4, shared_text, "en", "a"),
        (4, shared_text, "en", "a"),
        (5, shared_text, "de", "b"),
        (5, prose(3, 80), "en", "b"),
        (6, shared_text.upper(), "en", "Z"),
        (-7, "one", "en", "é"),
        (8, "Größe 😀 naïve word 中文 \x00\x00 it's  two\n\n lines \n", "de", "a"),
        (2**62, prose(4, 40_000) + " " + shared_text, "en", "b"),
        (9, "a" * 3000, "en", ""),
        (10, "same line\n" * 50, "en", "a"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang, source])`` rows, with extra columns to test name collisions."""
    row_dicts = [dict(zip(_SCHEMA.names, (*row, "en", "web"))) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(row_dicts, _SCHEMA))
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def stored_rows(input_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{input_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def query_duckdb_table(query: str, input_dir: str, table: str) -> list[dict]:
    """Run a DuckDB query against one Parquet table in ``input_dir`` and return the result rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table().to_pylist()
