"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

_SYLLABLES = "ka lo mi ne su ra ti vo en ul ar is ço üb ñe".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "two words",
    "  Leading, trailing  and\u00a0odd\u2003spaces \x1c\x85\n\n",
    "ÉCOLE école İstanbul straße ǅ 日本語のテキスト 🧿🙂 \x00 \ufeff",
    "it's we'll <|endoftext|> <s> </s>   <|endoftext|>!",
]

# Column names that the operators themselves use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key _key _key_ _turn _fields _firsts _scan _overlaps _right__key row rank range content place "
    "leads divided turn salt first fingerprint component draw good views start chunk block "
    "keep kept score overlaps licenses piece_ids clean_text n_tokens dotted.name"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark, texts: Iterable) -> DataFrame:
    """Build a documents DataFrame from texts (with ids starting at 0) or ``(id, text)`` pairs."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return make_df(spark, "doc_id long, text string", *rows)


def odd_rows() -> list[tuple]:
    """Return edge-case rows: nulls, blanks, a very long text, a very long word, ties and duplicates."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(20, 200_000)),
        (21, "ab" * 30_000),
        (22, generate_text(22, 60)),
        (22, generate_text(22, 60)),
        (22, generate_text(23, 60)),
        (23, generate_text(22, 60)),
        (None, generate_text(22, 60)),
        (None, generate_text(24, 60)),
        (None, None),
    ]


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def read_texts(data_dir: str, table_name: str = "documents") -> dict:
    """Read a sample table into a mapping from id to text."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist(), strict=True))


def write_documents(folder: str, rows: Iterable[tuple]) -> str:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), f"{folder}/documents.parquet")
    return folder


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return pa.table(conn.sql(query))
