"""Schemas and reader for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from siteledger.sources.tables import TableFolder

CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus(spark: SparkSession, input_dir: str) -> TableFolder:
    """Return the documents, labels, benchmark and web pages tables, each loaded lazily."""
    return TableFolder(spark, input_dir, CORPUS_SCHEMAS)
