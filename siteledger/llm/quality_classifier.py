"""Text quality scoring with an interpretable additive model."""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm.additive_model import AdditiveModel, fit_additive_model
from siteledger.llm.frames import prepare_udf_text
from siteledger.llm.training import collect_examples, sample_labelled_documents

# ASCII character classes. The fraction of a text's bytes in each class is a feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}


class TextFeatures(NamedTuple):
    """Feature vector for one text. The model's lookup tables are keyed by index in this tuple."""

    log_words: float
    word_length: float
    words_per_line: float
    # The remaining features are ratios between 0 and 1.
    distinct_words: float
    distinct_word_pairs: float
    distinct_lines: float
    commonest_word: float
    capitals: float
    digits: float
    stops: float
    exclamations: float
    symbols: float


def text_features(text: str) -> TextFeatures:
    """Extract features from the full text. All features are 0 for empty text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return TextFeatures(
        log_words=math.log1p(len(words)),
        word_length=sum(map(len, words)) / n_words,
        words_per_line=len(words) / n_lines,
        distinct_words=len(word_counts) / n_words,
        distinct_word_pairs=len(set(pairwise(words))) / max(n_words - 1, 1),
        distinct_lines=len(set(lines)) / n_lines,
        commonest_word=max(word_counts.values(), default=0) / n_words,
        **{
            name: (len(data) - len(data.translate(None, chars.encode())))
            / max(len(data), 1)
            for name, chars in CHARACTER_CLASSES.items()
        },
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> AdditiveModel:
    """Train a classifier from ``labels`` (``doc_id``, ``label``), where 1 means high quality.

    Uses the full text of up to ``max_rows`` documents, selected by ``sample_labelled_documents``.
    With no training data, the model scores every text 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_rows)
    rows, sample_labels, weights = collect_examples(
        sample, text_features, "array<double>"
    )
    features = rows.flatten().to_numpy().reshape(-1, len(TextFeatures._fields))
    return fit_additive_model(
        features, (np.array(sample_labels) == 1).astype(float), weights
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score``, the probability of high quality, using only the full text.

    Null text is scored as empty, and lengths above the training range are treated as its maximum.
    Duplicate rows get identical scores, empty input returns no rows, and other columns are preserved.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(text.as_py()) for text in texts])
        return pa.array(model.predict(features.reshape(-1, len(TextFeatures._fields))))

    return docs.withColumn("quality_score", predict_quality(prepare_udf_text(docs)))
