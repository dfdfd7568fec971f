from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from siteledger.llm import definitions, queries
from siteledger.llm.robust_covariance import (
    chi_square_quantile,
    minimum_covariance_determinant,
)
from siteledger.llm.text_statistics import with_text_statistics
from siteledger.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.building import EDGE_CASE_TEXTS, documents, fetch_rows, prose, read_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts_by_brute_force(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in data)
    word_chars = len(b"".join(words).decode())
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(docs_of):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a b " * 50_000, prose(0, 30_000), "ab c d a bc d"]
    texts += ["".join(rng.choices("ab# \n", k=rng.randint(0, 120))) for _ in range(300)]
    expected = dict(enumerate(map(counts_by_brute_force, texts)))
    assert (
        collect_by_key(with_text_statistics(docs_of(texts)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_sample_verdicts_match_reference_sql_and_labels(spark, sample_dir):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        fetch_rows(sample_dir, definitions.TEXT_STATISTICS_SQL),
    )
    assert not any(row.kept for row in rows if row.base_failed)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    eval_rows = [row for row in rows if not row.base_failed and row.doc_id in labels]
    assert np.mean([row.kept for row in eval_rows if labels[row.doc_id] == 1]) >= 0.99
    assert np.mean([row.kept for row in eval_rows if labels[row.doc_id] == 0]) <= 0.05


def test_mcd_is_robust_when_a_third_of_points_are_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 80.0], [80.0, 100.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 2000)
    outliers = rng.normal([90, -60], 1, (1000, 2))
    points = (
        [(1, list(x)) for x in (*inliers, *outliers)]
        + [(2, [7.0, 7.0])] * 5
        + [(3, [1.0, 2.0])]
    )
    points_df = literal_table(spark, points, {"key": "bigint", "x": "array<double>"})
    estimates = collect_by_key(
        minimum_covariance_determinant(points_df, 2), "key", "n", "center", "precision"
    )

    n, center, precision = estimates[1]
    assert n == 3000 and center == pytest.approx([50, -20], abs=1)
    assert np.linalg.inv(np.reshape(precision, (2, 2))) == pytest.approx(
        covariance, rel=0.15
    )
    assert estimates[2] == (5, [7, 7], [1, 0, 0, 1])
    assert estimates[3] == (1, [1, 2], [1, 0, 0, 1])


def test_outliers_are_detected_per_source(spark, corpus_of):
    def make_table_text(seed):
        return prose(seed).replace(" ", "| ")

    rows = [
        *documents(map(prose, range(300)), source="essays"),
        *documents(map(make_table_text, range(70)), first_id=300, source="tables"),
        *documents([make_table_text(99)], first_id=400, source="essays"),
        # This source has too few documents to fit its own baseline.
        *documents([make_table_text(98), prose(500)], first_id=401, source=None),
    ]
    kept_by_id = collect_by_key(
        queries.quality_verdicts(spark, corpus_of(documents=rows)), "doc_id", "kept"
    )
    assert {doc_id for doc_id in kept_by_id if not kept_by_id[doc_id]} == {400, 401}


@pytest.mark.parametrize(
    ("share", "dims", "tabulated"), [(0.975, 6, 14.449), (0.5, 2, 1.386)]
)
def test_chi_square_quantiles_approximate_tabulated_values(share, dims, tabulated):
    assert chi_square_quantile(share, dims) == pytest.approx(tabulated, rel=0.02)
