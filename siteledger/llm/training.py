"""Sample labelled documents for classifier training."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.frames import prepare_join_table, apply_text_udf
from siteledger.sources.scratch import materialize

# Prevents random variation from leaving a very small sample with too few candidates.
_SAMPLE_RANK_MARGIN = 100


def in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in ``fold`` out of ``of`` folds, based only on a hash of its id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` full texts with their ``label`` and that label's ``population``.

    The sample is stratified with an equal quota per label; a rare label's unused quota goes to the
    others. Rows within a label are selected by id hash, so the result is independent of partitioning.
    Null labels and labels without a document are ignored, and duplicate rows are sampled once.
    Only the sample itself is shuffled.
    """
    ranked = select_sample_candidates(labels, max_rows).orderBy(
        "turn", "doc_id", "label"
    )
    sampled_labels = ranked.limit(max_rows).drop("turn").distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return materialize(
        texts.groupBy(*sampled_labels.columns).agg(F.max("text").alias("text"))
    )


def select_sample_candidates(labels: DataFrame, max_rows: int) -> DataFrame:
    """Prefilter labelled ids to the candidates for a sample of ``max_rows``.

    ``turn`` is an id's expected rank within its label, estimated from its hash. The final selection
    runs in a single task, which receives about twice ``max_rows`` ids per label after this filter.
    A plain top-k would send it ``max_rows`` ids from every partition.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    populations = valid_labels.groupBy("label").agg(F.count("*").alias("population"))
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    return (
        valid_labels.join(prepare_join_table(populations, row_bytes=64), "label")
        .withColumn("turn", hash_fraction * F.col("population"))
        .filter(F.col("turn") <= 2 * max_rows + _SAMPLE_RANK_MARGIN)
    )


def collect_examples(
    sample: DataFrame, featurize: Callable[[str], Any], feature_type: str
) -> tuple[pa.Array, list, np.ndarray]:
    """Collect the sample's features, labels and weights in a deterministic order.

    ``featurize`` runs on the executors and maps each text to features of bounded size. The weights
    average 1 and restore the label proportions from before sampling.
    """
    features = apply_text_udf(sample, featurize, feature_type)
    examples = sample.select(
        "doc_id", "label", "population", features.alias("features")
    ).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    labels = examples["label"].to_pylist()
    weights = _inverse_sampling_weights(labels, examples["population"].to_pylist())
    return examples["features"].combine_chunks(), labels, weights


def _inverse_sampling_weights(
    labels: Sequence, populations: Sequence[int]
) -> np.ndarray:
    sample_counts = Counter(labels)
    weights = np.array(
        [n / sample_counts[label] for label, n in zip(labels, populations, strict=True)]
    )
    return weights / weights.mean() if len(weights) else weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
