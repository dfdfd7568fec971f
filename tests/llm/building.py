"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.corpus import CORPUS_SCHEMAS
from siteledger.sources.tables import literal_table
from tests.building import ARROW_TYPES

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra", "no", "su", "ki", "ta", "mo", "ri"],
    "bb": ["sch", "ein", "berg", "ung", "lich", "zu", "keit", "ach", "ver", "ö"],
    "cc": ["eau", "é", "oi", "ment", "que", "elle", "aux", "ç", "ier", "ou"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "two\n\nwords ",
    "a a a a a a",
    "ÉCOLE école İ ß \x1c\x85\xa0 🏭 उद्योग 漢字 \x00",
    "line\nline\n \n \nline\r\n#*$%&|<>",
    "1234 5678",
]

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    id key _key_hash x n count size digest label population tokens start window tile low high a.b
""".split()


def prose(seed: int, words: int = 80, language: str = "aa") -> str:
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return "".join(
        word + ("\n" if i % 17 == 16 else " ") for i, word in enumerate(tokens)
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def documents(
    texts: Iterable[str | None], first_id: int = 0, **overrides
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": "aa", "source": "web", **overrides}
        | {"n_chars": None if text is None else len(text)}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents() -> list[dict]:
    """Build rows with unusual and very long texts, nulls in each column, and duplicate rows and IDs."""
    rows = documents(
        [*EDGE_CASE_TEXTS, prose(0, 30_000), "x" * 200_000, prose(1), prose(1)]
    )
    null_rows = [
        rows[-1] | {"doc_id": 100 + i, column: None} for i, column in enumerate(rows[0])
    ]
    return [
        *rows,
        *null_rows,
        rows[-1],
        rows[-1] | {"text": "other"},
        dict.fromkeys(rows[0]),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        arrow_schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in schema.items()}
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def make_labels_df(
    spark: SparkSession, labels: Iterable, dtype: str = "int"
) -> DataFrame:
    return literal_table(spark, enumerate(labels), {"doc_id": "bigint", "label": dtype})


def read_rows(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def fetch_rows(corpus_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in CORPUS_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{corpus_dir}/{name}.parquet')"
            )
        return conn.sql(query).fetchall()
