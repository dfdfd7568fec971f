"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage
and ``sf_dir`` is the corpus directory with the labels and benchmark. All stages except the last
preserve the input columns. Null or empty text passes every filter and is packed as a single EOS
token, and empty input produces empty output. See the operator docstrings for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.corpus import read_corpus
from siteledger.llm.decontamination import drop_contaminated
from siteledger.llm.jaccard import drop_near_duplicates
from siteledger.llm.pii import redact_personal_data
from siteledger.llm.queries import build_packing_plan
from siteledger.llm.toxicity import drop_toxic, train_toxicity_model
from siteledger.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags."""
    corpus = read_corpus(spark, sf_dir)
    labels = corpus.labels.select("doc_id", F.col("toxic").alias("label"))
    return drop_toxic(docs, train_toxicity_model(corpus.documents, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir).benchmark)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by markers, and bring ``n_chars`` up to date. No row is dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its assigned 1024-token sequence and offset."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
