"""Contract tests for all operators: every row gets a result and input columns are preserved."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siteledger.llm.corpus import read_corpus
from siteledger.llm.decontamination import flag_contamination
from siteledger.llm.jaccard import JaccardJoin
from siteledger.llm.language_id import identify_languages, train_language_model
from siteledger.llm.packing import pack_pieces
from siteledger.llm.pii import find_personal_data
from siteledger.llm.quality_classifier import score_quality, train_quality_model
from siteledger.llm.quality_rules import apply_quality_rules
from siteledger.llm.sharding import shard_documents
from siteledger.llm.text_statistics import with_text_statistics
from siteledger.llm.toxicity import score_toxicity, train_toxicity_model
from siteledger.llm.url_filters import apply_url_rules
from siteledger.sources.scratch import new_scratch_path
from tests.comparing import executed_plan
from tests.llm.building import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    with_conflicting_columns,
)


def labels(docs, expression):
    return docs.selectExpr("doc_id", f"{expression} AS label")


def make_single_rule_df(docs):
    return docs.sparkSession.sql("SELECT 'org' AS host, '' AS path, 'block' AS verdict")


# Name -> (operator, an output column it adds, that column's expected value for null text).
OPERATORS = {
    "sharding": (
        lambda docs: shard_documents(
            docs, new_scratch_path(docs.sparkSession, "map"), 3, n_slots=16
        ),
        "map_version",
        1,
    ),
    "url filters": (
        lambda docs: apply_url_rules(
            docs.withColumn("url", F.col("text")), make_single_rule_df(docs)
        ),
        "verdict",
        "allow",
    ),
    "quality rules": (
        lambda docs: apply_quality_rules(with_text_statistics(docs)),
        "kept",
        False,
    ),
    "decontamination": (
        lambda docs: flag_contamination(
            docs, docs.selectExpr("1L AS item_id", "'a a a' AS text")
        ),
        "contaminated",
        False,
    ),
    "language": (
        lambda docs: identify_languages(
            docs, train_language_model(docs, labels(docs, "lang"))
        ),
        "lang_pred",
        "und",
    ),
    "quality classifier": (
        lambda docs: score_quality(
            docs, train_quality_model(docs, labels(docs, "int(NULL)"))
        ),
        "quality_score",
        0.5,
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, train_toxicity_model(docs, labels(docs, "doc_id % 2"))
        ),
        "toxicity_score",
        0.0,
    ),
    "personal data": (find_personal_data, "pii_spans", []),
    "packing": (
        lambda docs: pack_pieces(docs.withColumn("length", F.lit(8)), 8),
        "offset",
        0,
    ),
}
BUILT_IN_ONLY = ["sharding", "url filters", "quality rules", "decontamination"]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark, corpus_of):
    corpus_dir = corpus_of(
        documents=make_edge_case_documents() if request.param == "odd" else []
    )
    return with_conflicting_columns(read_corpus(spark, corpus_dir).documents)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_and_populates_output_column(docs, name):
    operator, output_column, expected_for_null_text = OPERATORS[name]
    result_df = operator(docs.withColumn(output_column, F.lit("stale")))
    rows = result_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        row[:5] for row in docs.collect()
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[column] == "mine" for row in rows for column in CONFLICTING_COLUMN_NAMES
    )
    assert all(row[output_column] not in (None, "stale") for row in rows)
    assert all(
        row[output_column] == expected_for_null_text for row in rows if row.text is None
    )
    if name in BUILT_IN_ONLY:
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", executed_plan(result_df)
        )


def test_jaccard_join_returns_one_row_per_id_and_never_matches_empty_text(docs):
    ids = [row.doc_id for row in docs.collect()]
    rows = JaccardJoin(docs).components().collect()
    expected = Counter(set(ids) - {None}) + Counter({None: ids.count(None)})
    assert Counter(row.doc_id for row in rows) == expected
    assert all(
        row.component_id == row.doc_id
        for row in rows
        if row.doc_id is None or not row.n_shingles
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The corrupted text is synthetic test data.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'FF20') || 'a@b.example' AS text")
    assert find_personal_data(docs).select("pii_spans").first() == ([("email", 2, 13)],)
