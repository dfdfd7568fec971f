"""Toxicity scoring with a bag of subword embeddings.

Follows the fastText model from Joulin et al., "Bag of Tricks for Efficient Text Classification"
(2016): a text's character n-gram embeddings are averaged and fed to a linear softmax, and both layers
are trained jointly. An unseen misspelling still shares most n-grams with the correct spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.frames import apply_text_udf, prepare_udf_text
from siteledger.llm.subwords import subword_buckets
from siteledger.llm.training import (
    collect_examples,
    sample_labelled_documents,
    sigmoid,
    softmax,
)
from siteledger.sources.scratch import materialize

SHORTEST_NGRAM = 3
LONGEST_NGRAM = 6
BUCKET_BITS = 22
TOXICITY_THRESHOLD = 0.3

# For vocabulary selection, counts from longer texts are scaled down to a page of this many n-grams.
NGRAMS_PER_PAGE = 3000
# Each n-gram's scaled frequency within a text is then capped at this value.
MAX_TERM_FREQUENCY = 3
# Frequencies are summed as fixed-point integers so the totals do not depend on row order.
_FIXED_POINT_SCALE = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """The n-grams that have an embedding. Out-of-vocabulary n-grams are averaged in as zero vectors."""

    # Maps each hash bucket to its embedding row, or to ``size`` if it is out of vocabulary.
    row_of_bucket: np.ndarray
    size: int

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding rows of a text's n-grams and their relative frequencies."""
        counts = sum(
            np.bincount(self.row_of_bucket.take(block), minlength=self.size + 1)
            for block in _ngram_buckets(text)
        )
        rows = np.flatnonzero(counts[:-1])
        return rows.astype(np.int16), (counts[rows] / max(counts.sum(), 1)).astype(
            np.float32
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    embeddings: np.ndarray
    # Softmax layer parameters, in class order: harmless, toxic.
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        rows, frequencies = self.vocabulary.bag(text)
        if not len(rows):
            return 0.0
        return float(
            softmax(frequencies @ self.embeddings[rows] @ self.weights + self.bias)[1]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    vocabulary_size: int = 1024,
    dims: int = 8,
    steps: int = 300,
) -> ToxicityModel:
    """Train a classifier on ``labels`` (``doc_id``, ``label``), where 1 marks a toxic document.

    Uses the full text of at most ``max_rows`` documents, chosen by ``sample_labelled_documents``.
    The vocabulary holds the ``vocabulary_size`` n-grams most strongly associated with toxic texts.
    If either class has no examples, the vocabulary is empty and every text scores as harmless.
    """
    if not 0 < vocabulary_size <= np.iinfo(np.int16).max:
        raise ValueError("vocabulary_size must be from 1 to 32767")
    sample = sample_labelled_documents(docs, labels, max_rows)
    vocabulary, salience = _select_vocabulary(sample, vocabulary_size)
    bag_type = "struct<rows: array<smallint>, shares: array<float>>"
    bags, targets, weights = collect_examples(sample, vocabulary.bag, bag_type)
    params = _fit_classifier(
        _SparseBagMatrix.of(bags),
        np.array(targets) == 1,
        weights,
        salience,
        dims,
        steps,
    )
    return ToxicityModel(vocabulary, *params)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score``, the probability that a document is toxic, based only on its full text.

    Text with no in-vocabulary n-grams, including null or empty text, scores 0. The score reflects
    the density of abusive language, not text length. Duplicate rows get the same score, and empty
    input yields no rows. Other columns are preserved.
    """
    return docs.withColumn(
        "toxicity_score", apply_text_udf(docs, model.score, "double")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    return docs.filter(apply_text_udf(docs, model.score, "double") < threshold)


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    return subword_buckets(text, SHORTEST_NGRAM, LONGEST_NGRAM, BUCKET_BITS)


def _select_vocabulary(sample: DataFrame, size: int) -> tuple[Vocabulary, np.ndarray]:
    """Return the n-grams most associated with toxic texts by G statistic, and their salience."""
    counts = _aggregate_term_frequencies(sample)
    toxic = F.col("toxic")
    harmless = F.col("harmless")
    totals = counts.agg(F.sum(toxic), F.sum(harmless)).first()
    buckets = np.empty(0, np.int64)
    salience = np.empty(0)
    if all(totals):
        toxic_rate = totals[0] / sum(totals)
        g_score = sum(
            F.zeroifnull(observed * F.log(observed / (prior * (toxic + harmless))))
            for observed, prior in ((toxic, toxic_rate), (harmless, 1 - toxic_rate))
        )
        log_odds = F.log1p(toxic / toxic_rate) - F.log1p(harmless / (1 - toxic_rate))
        top_ngrams = (
            counts.filter((log_odds > 0) & (g_score > 0))
            .orderBy(g_score.desc(), "bucket")
            .limit(size)
            .select("bucket", g_score.alias("evidence"), log_odds.alias("log_odds"))
            .toArrow()
        )
        buckets, g_score, log_odds = (
            column.to_numpy() for column in top_ngrams.columns
        )
        salience = g_score / g_score.max(initial=1) * log_odds
    row_of_bucket = np.full(1 << BUCKET_BITS, len(buckets), np.int16)
    row_of_bucket[buckets] = np.arange(len(buckets))
    return Vocabulary(row_of_bucket, len(buckets)), salience


def _term_frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets of the full text and their capped per-page frequencies.

    Binary presence would be a weak signal, since a long text contains nearly every n-gram.
    """
    buckets = counts = np.empty(0, np.int64)
    for block in _ngram_buckets(text):
        buckets, inverse = np.unique(np.append(buckets, block), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, np.ones(len(block))))
    n_pages = max(counts.sum() / NGRAMS_PER_PAGE, 1)
    return buckets, np.minimum(counts / n_pages, MAX_TERM_FREQUENCY)


def _aggregate_term_frequencies(sample: DataFrame) -> DataFrame:
    """Sum each bucket's term frequencies over the sample's ``harmless`` and ``toxic`` texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, is_toxic in zip(*batch.columns, strict=True):
                text_buckets, freqs = _term_frequencies(text.as_py())
                counts[int(is_toxic.as_py())][text_buckets] += np.ceil(
                    freqs * _FIXED_POINT_SCALE
                ).astype(int)
        buckets = np.flatnonzero(counts.any(axis=0))
        columns = [buckets, counts[0][buckets], counts[1][buckets]]
        yield pa.record_batch(columns, ["bucket", "harmless", "toxic"])

    texts = sample.select(
        prepare_udf_text(sample), (F.col("label") == 1).alias("is_toxic")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "bucket bigint, harmless bigint, toxic bigint"
    )
    sums = (
        (F.sum(name) / _FIXED_POINT_SCALE).alias(name) for name in ("harmless", "toxic")
    )
    return materialize(partial_counts.groupBy("bucket").agg(*sums))


class _SparseBagMatrix(NamedTuple):
    """A sparse document-term matrix in COO format, with terms indexed by embedding row."""

    texts: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, bags: pa.StructArray) -> _SparseBagMatrix:
        rows = bags.field("rows")
        frequencies = bags.field("shares")
        text_indices = rows.value_parent_indices().to_numpy()
        return cls(
            text_indices,
            rows.flatten().to_numpy().astype(np.intp),
            frequencies.flatten().to_numpy(),
        )


def _fit_classifier(
    bags: _SparseBagMatrix,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    salience: np.ndarray,
    dims: int,
    steps: int,
    learning_rate: float = 0.05,
    weight_decay: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly train the embeddings, softmax weights and bias with Adam on cross-entropy loss.

    Each embedding is a learned vector scaled by its n-gram's salience, so weight decay suppresses the
    many n-grams that correlate with toxicity by chance. This matters when there are few labels.
    """
    # An abusive word makes up about 1% of a text.
    scales = 100 * salience[:, None]
    vectors = np.zeros((len(salience), dims))
    weights = np.random.default_rng(0).normal(0, 0.5, (dims, 2))
    bias = np.zeros(2)
    params = [vectors, weights, bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )

    # A two-class softmax depends only on the logit difference, and averaging embeddings is linear,
    # so each sparse product needs only a scalar per n-gram rather than a full vector.
    contrast = np.array([-1.0, 1.0])
    for step in range(1, steps + 1):
        embeddings = scales * vectors
        direction = weights @ contrast
        logit_terms = (embeddings @ direction)[bags.rows] * bags.shares
        probabilities = sigmoid(
            np.bincount(bags.texts, logit_terms, len(is_toxic)) + bias @ contrast
        )
        errors = sample_weights * (probabilities - is_toxic) / len(is_toxic)
        row_errors = np.bincount(
            bags.rows, errors[bags.texts] * bags.shares, len(salience)
        )
        grads = [
            scales * np.outer(row_errors, direction) + weight_decay * vectors,
            np.outer(row_errors @ embeddings, contrast) + weight_decay * weights,
            errors.sum() * contrast,
        ]
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return scales * vectors, weights, bias
