from __future__ import annotations

import pytest

import corpus_pipeline
from siteledger.llm.corpus import read_corpus
from siteledger.sources.scratch import materialize
from tests.comparing import collect_by_key
from tests.llm.building import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

# The toxic text, email address and benchmark item are synthetic test data.
TOXIC_SUFFIX = " blockhead blockhead"
BENCHMARK_ITEM = prose(50, 30)
TEXTS = {
    "toxic original": prose(51, 120) + TOXIC_SUFFIX,
    "copy of the toxic one": prose(51, 120),
    "original": prose(52, 200),
    "exact copy": prose(52, 200),
    "near copy": replace_random_words(prose(52, 200), 0, 2),
    "leak": f"{prose(53)} {BENCHMARK_ITEM}",
    "address": f"{prose(54)} ann@mail.example.com",
    "null": None,
}
DOC_IDS = dict(zip(TEXTS, range(1000, 2000)))


@pytest.fixture(scope="module")
def folder(corpus_of):
    labels = [int(i % 4 == 0) for i in range(80)]
    labelled_docs = documents(
        prose(100 + i, 120) + TOXIC_SUFFIX * label for i, label in enumerate(labels)
    )
    return corpus_of(
        documents=labelled_docs + documents(TEXTS.values(), first_id=1000),
        labels=[{"doc_id": i, "toxic": label} for i, label in enumerate(labels)],
        benchmark=[{"item_id": 0, "text": BENCHMARK_ITEM}],
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = read_corpus(spark, folder).documents.filter("doc_id >= 1000")
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids = (
            collect_by_key(docs, "doc_id", "text").keys()
            - collect_by_key(output_df, "doc_id", "text").keys()
        )
        dropped_by_stage[name], docs = [
            case for case in DOC_IDS if DOC_IDS[case] in dropped_ids
        ], output_df
    assert dropped_by_stage == {
        "toxicity": ["toxic original"],
        "near_duplicates": ["exact copy", "near copy"],
        "decontamination": ["leak"],
        "pii": [],
    }
    redacted_text = f"{prose(54)} [EMAIL]"
    output_by_id = collect_by_key(docs, "doc_id", "text", "n_chars")
    assert output_by_id[DOC_IDS["address"]] == (redacted_text, len(redacted_text))
    assert output_by_id[DOC_IDS["null"]] == (None, None)


def test_run_packs_exactly_the_documents_that_pass_all_filters(spark, folder):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    passing_ids = [
        DOC_IDS[case]
        for case in ("copy of the toxic one", "original", "address", "null")
    ]
    assert packed_ids == {*passing_ids, *(i for i in range(80) if i % 4)}


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_edge_cases_and_keeps_null_text_rows(
    spark, folder, corpus_of, name, rows
):
    docs = with_conflicting_columns(
        read_corpus(spark, corpus_of(documents=rows)).documents
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert name == "packing" or result_df.dtypes == docs.dtypes
    ids_without_text = {row["doc_id"] for row in rows if not row["text"]}
    assert (
        ids_without_text
        <= {row.doc_id for row in result_df.collect()}
        <= {r["doc_id"] for r in rows}
    )
