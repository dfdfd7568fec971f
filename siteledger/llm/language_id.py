"""Language identification with error-correcting output codes.

Each language has a codeword, and each codeword bit has a binary classifier over character n-grams.
A text is assigned the language whose codeword is nearest to the predicted bits, which tolerates a
few bit errors. Distance follows the loss-weighted decoding of Escalera, Pujol and Radeva, "On the
Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from siteledger.llm.frames import apply_text_udf, with_struct_fields
from siteledger.llm.subwords import subword_buckets
from siteledger.llm.training import (
    collect_examples,
    sample_labelled_documents,
    sigmoid,
    softmax,
)

UNDETERMINED = "und"
BUCKET_BITS = 14
MAX_NGRAM_LENGTH = 4
LEARNING_RATE = 0.5

NgramProfile = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # Shape (n_languages, n_bits). Entries are +1 or -1.
    codewords: np.ndarray
    # Shape (n_buckets, n_bits). Each column holds the weights of one linear classifier.
    classifiers: np.ndarray
    # Shape (n_languages, n_bits). Decoding weight of each bit per language; rows sum to 1.
    reliability: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return the probability of each language, given the per-bit classifier margins."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Two codewords differ in about half of their bits.
        return softmax(-losses * len(margins) / 2)

    def identify(self, text: str, min_prob_gap: float) -> tuple[str, float, bool]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        buckets, values = _build_ngram_profile(text)
        probs = self.chances(values @ self.classifiers[buckets])
        *_, second, best = 0.0, *np.sort(probs)
        return (
            self.languages[probs.argmax()],
            float(best),
            bool(best - second < min_prob_gap),
        )


def train_language_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, epochs: int = 4
) -> LanguageModel:
    """Train a language classifier from ``labels`` (``doc_id``, ``label``).

    Uses the full text of up to ``max_rows`` documents, selected by ``sample_labelled_documents``.
    With no training data, the model has no languages and predicts ``und`` for every text.
    """
    sample = sample_labelled_documents(docs, labels, max_rows)
    profile_type = "struct<buckets: array<smallint>, values: array<float>>"
    rows, sample_labels, _ = collect_examples(
        sample, _build_ngram_profile, profile_type
    )
    profiles = [
        (row["buckets"].values.to_numpy(), row["values"].values.to_numpy())
        for row in rows
    ]
    languages, class_ids = np.unique(
        np.array(sample_labels, dtype=object), return_inverse=True
    )
    codebook = codewords(len(languages))
    return LanguageModel(
        list(languages),
        codebook,
        *_fit_bit_classifiers(profiles, class_ids, codebook, epochs),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``ambiguous``, using only the full text.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_prob_gap``.
    Ties are broken alphabetically. Null text and text without letters is ``und`` and ambiguous,
    with score 0. Duplicate rows get identical results, and empty input returns no rows.
    Other columns are preserved unless they share a name with an output column.
    """
    result_type = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    prediction = apply_text_udf(
        docs, lambda text: model.identify(text, min_prob_gap), result_type
    )
    return with_struct_fields(docs, prediction)


def codewords(n_classes: int) -> np.ndarray:
    """Build a codebook in which any two codewords differ in at least half of their bits.

    Up to five classes use an exhaustive code, with one bit per binary split of the classes.
    Larger codebooks use the rows of a Hadamard matrix.
    """
    if n_classes < 2:
        return np.ones((n_classes, 0))
    if n_classes <= 5:
        rows = (1 << np.arange(n_classes)) >> 1
        n_columns = 1 << (n_classes - 1)
    else:
        rows = np.arange(n_classes)
        n_columns = 1 << (n_classes - 1).bit_length()
    return np.where(
        np.bitwise_count(rows[:, None] & np.arange(1, n_columns)) % 2, -1.0, 1.0
    )


def _build_ngram_profile(text: str) -> NgramProfile:
    """Return a sparse unit vector: n-gram buckets and the square roots of their frequencies."""
    blocks = subword_buckets(text, 1, MAX_NGRAM_LENGTH, BUCKET_BITS)
    counts = sum(np.bincount(block, minlength=1 << BUCKET_BITS) for block in blocks)
    buckets = np.flatnonzero(counts > 0)
    nonzero = counts[buckets]
    return buckets.astype(np.int16), np.sqrt(
        nonzero / max(nonzero.sum(), 1), dtype=np.float32
    )


def _fit_bit_classifiers(
    profiles: Sequence[NgramProfile],
    class_ids: np.ndarray,
    codebook: np.ndarray,
    epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic classifier per bit with AdaGrad; return weights and per-language reliability.

    Reliability is measured in the first epoch, where each example is scored before it is trained on.
    """
    classifiers = np.zeros((1 << BUCKET_BITS, codebook.shape[1]), np.float32)
    squared_gradients = np.full_like(classifiers, 1e-3)
    correct_counts = np.ones_like(codebook)
    rng = np.random.default_rng(0)
    for epoch in range(epochs):
        for index in rng.permutation(len(profiles)):
            (buckets, values), bits = profiles[index], codebook[class_ids[index]]
            weights = classifiers.take(buckets, axis=0)
            signed_margins = bits * (values @ weights)
            if epoch == 0:
                correct_counts[class_ids[index]] += signed_margins > 0
            gradient = np.outer(
                values, (-bits * sigmoid(-signed_margins)).astype(np.float32)
            )
            squared_sum = squared_gradients.take(buckets, axis=0) + gradient**2
            squared_gradients[buckets] = squared_sum
            classifiers[buckets] = weights - LEARNING_RATE * gradient / np.sqrt(
                squared_sum
            )
    return classifiers, correct_counts / correct_counts.sum(axis=1, keepdims=True)
