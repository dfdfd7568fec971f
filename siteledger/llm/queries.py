"""Queries that run the corpus operators on a corpus directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.corpus import read_corpus
from siteledger.llm.decontamination import flag_contamination
from siteledger.llm.frames import text_or_empty
from siteledger.llm.jaccard import JaccardJoin
from siteledger.llm.language_id import identify_languages, train_language_model
from siteledger.llm.packing import split_into_pieces, pack_pieces
from siteledger.llm.pii import find_personal_data
from siteledger.llm.quality_classifier import score_quality, train_quality_model
from siteledger.llm.quality_rules import apply_quality_rules
from siteledger.llm.sharding import document_size_bytes, shard_documents
from siteledger.llm.text_statistics import with_text_statistics
from siteledger.llm.toxicity import score_toxicity, train_toxicity_model
from siteledger.llm.training import in_fold
from siteledger.llm.url_filters import apply_url_rules
from siteledger.sources.scratch import new_scratch_path, materialize
from siteledger.sources.tables import literal_table

# Default URL rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# PII kinds detected by format alone, without a keyword.
BASE_KINDS = ("email", "ip", "card", "phone")


def document_shards(
    spark: SparkSession,
    input_dir: str,
    n_shards: int = 8,
    map_folder: str | None = None,
) -> DataFrame:
    """Assign documents to shards balanced by bytes; ``slot`` is the position within the shard."""
    docs = read_corpus(spark, input_dir).documents.withColumns(
        {
            "size": document_size_bytes(),
            "text_crc32": F.crc32(text_or_empty().cast("binary")),
        }
    )
    return shard_documents(
        docs, map_folder or new_scratch_path(spark, "slot-map"), n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return whether the default rules allow or block each page's URL."""
    rules = literal_table(
        spark, URL_RULES, dict.fromkeys(("host", "path", "verdict"), "string")
    )
    verdicts = apply_url_rules(read_corpus(spark, input_dir).pages, rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    statistics = with_text_statistics(read_corpus(spark, input_dir).documents).drop(
        "text"
    )
    return apply_quality_rules(materialize(statistics)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training."""
    docs = read_corpus(spark, input_dir).documents
    held_out = in_fold(2, of=4)
    model = train_language_model(docs, _select_training_labels(docs, "lang", held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of high quality. A fifth are held out of training."""
    corpus = read_corpus(spark, input_dir)
    held_out = in_fold(0, of=5)
    labels = _select_training_labels(corpus.labels, "quality", held_out)
    scored = score_quality(
        corpus.documents, train_quality_model(corpus.documents, labels)
    )
    return _select_predictions(scored, F.col("quality_score"), held_out, threshold)


def toxicity_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being toxic. A quarter are held out of training."""
    corpus = read_corpus(spark, input_dir)
    held_out = in_fold(2, of=4)
    labels = _select_training_labels(corpus.labels, "toxic", held_out)
    scored = score_toxicity(
        corpus.documents, train_toxicity_model(corpus.documents, labels)
    )
    return _select_predictions(scored, F.col("toxicity_score"), held_out, threshold)


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its lowest document id."""
    join = JaccardJoin(read_corpus(spark, input_dir).documents, width, threshold)
    return join.components().select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the plan for packing document pieces into 1024-token training sequences."""
    return build_packing_plan(read_corpus(spark, input_dir).documents)


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_corpus(spark, input_dir).documents).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values."""
    corpus = read_corpus(spark, input_dir)
    return flag_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "reparameterised"
    )


def build_packing_plan(
    docs: DataFrame, capacity: int = 1024, end_token: int = 2
) -> DataFrame:
    """Split and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(docs, capacity, end_token)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), capacity
    )


def _select_training_labels(
    df: DataFrame, label_col: str, held_out: Column
) -> DataFrame:
    return df.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )
