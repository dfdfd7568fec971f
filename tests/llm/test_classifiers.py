"""Tests for the language, quality and toxicity models on held-out data and known-answer cases."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from siteledger.llm import queries, subwords
from siteledger.llm.additive_model import fit_additive_model
from siteledger.llm.language_id import (
    LanguageModel,
    codewords,
    identify_languages,
    train_language_model,
)
from siteledger.llm.quality_classifier import (
    score_quality,
    text_features,
    train_quality_model,
)
from siteledger.llm.toxicity import drop_toxic, train_toxicity_model
from siteledger.llm.training import sample_labelled_documents
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.building import SYLLABLES, make_labels_df, prose, read_rows

# Maps each query to (label table, label column, held-out fold, number of folds).
TASKS = {
    queries.document_languages: ("documents", "lang", 2, 4),
    queries.quality_scores: ("labels", "quality", 0, 5),
    queries.toxicity_scores: ("labels", "toxic", 2, 4),
}


def is_held_out(query, doc_id):
    *_, fold, n_folds = TASKS[query]
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.mark.parametrize(
    ("query", "prediction", "least_recall"),
    [
        (queries.document_languages, "lang_pred", 0.99),
        (queries.quality_scores, "predicted", 0.97),
        (queries.toxicity_scores, "predicted", 0.9),
    ],
)
def test_held_out_recall_meets_threshold_for_every_class(
    spark, data_dir, query, prediction, least_recall
):
    corpus_dir = str(data_dir / "sf0.1")
    table, column, *_ = TASKS[query]
    true_labels = {row["doc_id"]: row[column] for row in read_rows(corpus_dir, table)}
    rows = query(spark, corpus_dir).collect()
    assert all(row.held_out == is_held_out(query, row.doc_id) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    for label in set(true_labels.values()):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert (
            np.mean([row[prediction] == label for row in held_out_rows]) >= least_recall
        )


@pytest.mark.parametrize("query", TASKS)
def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, data_dir, corpus_of, query
):
    corpus_dir = str(data_dir / "sf0.001")
    label_overrides = {"lang": "zz", "quality": 0, "toxic": 1}
    tables = {
        table: [
            row
            | {"source": None}
            | (label_overrides if is_held_out(query, row["doc_id"]) else {})
            for row in read_rows(corpus_dir, table)[::-1]
        ]
        for table in ("documents", "labels")
    }
    assert_same_rows(
        query(spark, corpus_of(**tables)).collect(), query(spark, corpus_dir).collect()
    )


def test_sample_is_bounded_and_keeps_minority_class(spark, docs_of):
    labels_df = make_labels_df(spark, [1] * 10 + [0] * 980 + [None] * 10)
    docs_df = docs_of(["text"] * 1000)
    sample = sample_labelled_documents(
        docs_df.union(docs_df), labels_df, max_rows=50
    ).collect()
    assert Counter((row.label, row.population) for row in sample) == {
        (1, 10): 10,
        (0, 980): 40,
    }
    assert (
        sample_labelled_documents(
            docs_df, labels_df.union(labels_df), max_rows=5000
        ).count()
        == 990
    )


def test_subwords_are_per_word_ngrams_regardless_of_block_size(monkeypatch):
    def count_buckets(text):
        return Counter(
            np.concatenate([*subwords.subword_buckets(text, 3, 4, 40)]).tolist()
        )

    # " ab", "ab " and " ab " each occur twice; "abc" adds five n-grams, including another " ab".
    assert sorted(count_buckets("Ab, ab!\nABC").values()) == [1, 1, 1, 1, 2, 2, 3]
    expected = count_buckets(prose(0))
    monkeypatch.setattr(subwords, "_BLOCK_CHARS", 7)
    assert count_buckets(prose(0)) == expected


@pytest.mark.parametrize("n_classes", [2, 3, 4, 5, 6, 9, 40])
def test_codewords_differ_in_at_least_half_of_their_bits(n_classes):
    codebook = codewords(n_classes)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )
    assert (np.abs(codebook.sum(axis=0)) < n_classes).all()


def test_decoding_corrects_single_bit_errors():
    codebook = codewords(4)
    model = LanguageModel(
        list("abcd"), codebook, np.empty(0), np.full(codebook.shape, 1 / 7)
    )
    for language, bit in np.ndindex(codebook.shape):
        margins = 3 * codebook[language] * np.where(np.arange(7) == bit, -1, 1)
        assert model.chances(margins).argmax() == language


def test_language_id_uses_full_text_and_flags_ambiguous_input(spark, docs_of):
    languages = list(SYLLABLES) * 20
    texts = [prose(seed, 40, language) for seed, language in enumerate(languages)]
    model = train_language_model(
        docs_of(texts), make_labels_df(spark, languages, "string")
    )
    mixed_text = prose(1, 10_000, "aa") + " " + prose(2, 50_000, "cc")
    predictions = identify_languages(
        docs_of([mixed_text, "ѣѣ", "12 + 3", "", None]), model
    )
    predictions = collect_by_key(predictions, "doc_id", "lang_pred", "ambiguous")
    assert predictions[0] == ("cc", False)
    assert predictions[1][0] in SYLLABLES and predictions[1][1]
    assert predictions[2] == predictions[3] == predictions[4] == ("und", True)


def test_pairwise_term_learns_feature_interaction():
    rng = np.random.default_rng(0)
    train_features, test_features = rng.uniform(-1, 1, (2, 3000, 4))

    def make_labels(features):
        return (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_score(n_pairs):
        model = fit_additive_model(
            train_features, make_labels(train_features), np.ones(3000), n_pairs=n_pairs
        )
        return model, np.mean(
            (model.predict(test_features) > 0.5) == make_labels(test_features)
        )

    model, accuracy = fit_and_score(n_pairs=1)
    assert (1, 3) in model.tables and accuracy > 0.95
    assert fit_and_score(n_pairs=0)[1] < 0.6


def test_text_features_match_hand_computed_values():
    features = text_features("GO! GO!\nGO! GO!\n\n#1")
    assert features[1:7] == pytest.approx((14 / 5, 5 / 3, 2 / 5, 2 / 4, 2 / 3, 4 / 5))
    assert features[7:] == pytest.approx((8 / 19, 1 / 19, 0, 4 / 19, 1 / 19))
    assert not any(text_features(""))


def test_toxicity_model_detects_unseen_misspellings(spark, docs_of):
    # The insults and their misspellings are synthetic test data.
    insults = ["", "", "", " blockhead blockhead", " nincompoop nincompoop"] * 40
    texts = [prose(seed) + insult for seed, insult in enumerate(insults)]
    model = train_toxicity_model(
        docs_of(texts), make_labels_df(spark, [int(bool(i)) for i in insults])
    )
    suffixes = [
        "",
        " harmless words",
        " BLOCKHEEAD blockhedd",
        " nincomp00p ninncompoop",
    ]
    test_df = docs_of(
        [prose(900 + i, 50) + suffix for i, suffix in enumerate(suffixes)]
    )
    assert sorted(collect_by_key(drop_toxic(test_df, model), "doc_id", "lang")) == [
        0,
        1,
    ]


def test_toxicity_model_learns_insult_also_quoted_in_long_benign_texts(spark, docs_of):
    # The insult is synthetic test data.
    toxic_texts = [prose(seed) + " blockhead" * 3 for seed in range(30)]
    quoting_texts = [prose(100 + seed, 5000) + " blockhead" for seed in range(30)]
    clean_texts = [prose(200 + seed) for seed in range(30)]
    labels_df = make_labels_df(spark, [1] * 30 + [0] * 60)
    model = train_toxicity_model(
        docs_of(toxic_texts + quoting_texts + clean_texts), labels_df
    )
    test_texts = [prose(900 + i) + " blockhead" * 3 * (i % 2) for i in range(40)]
    non_toxic_df = drop_toxic(
        docs_of([*test_texts, prose(999, 5000) + " blockhead"]), model
    )
    assert sorted(collect_by_key(non_toxic_df, "doc_id", "lang")) == list(
        range(0, 41, 2)
    )


@pytest.mark.parametrize("n_labelled", [0, 3])
def test_models_handle_empty_or_single_class_training_data(spark, docs_of, n_labelled):
    docs_df = docs_of(map(prose, range(3)))
    positive_labels_df = make_labels_df(spark, [1] * n_labelled)
    language_model = train_language_model(
        docs_df, make_labels_df(spark, ["aa"] * n_labelled, "string")
    )
    assert identify_languages(docs_df, language_model).first().lang_pred == (
        "aa" if n_labelled else "und"
    )
    quality_score = (
        score_quality(docs_df, train_quality_model(docs_df, positive_labels_df))
        .first()
        .quality_score
    )
    assert quality_score > 0.8 if n_labelled else quality_score == 0.5
    assert (
        drop_toxic(docs_df, train_toxicity_model(docs_df, positive_labels_df)).count()
        == 3
    )
