"""The benchmark questions in this file are synthetic test data."""

from __future__ import annotations

import re

import pytest

from siteledger.llm import frames, queries
from siteledger.llm.corpus import read_corpus
from siteledger.llm.decontamination import drop_contaminated, flag_contamination
from tests.comparing import collect_by_key
from tests.llm.building import documents, prose, read_rows

WORD_PROBLEM_TEMPLATE = (
    "{} walks {} {} every morning while {} walks {} {}, so how much further than {} does {} "
    "walk on the way to school?"
)
ORIGINAL_ITEM = WORD_PROBLEM_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 5, "miles", "Alice", "Bob"
)
PERTURBED_ITEM = WORD_PROBLEM_TEMPLATE.format(
    "Carmen", "1,200.5", "km", "Dev", 8, "km", "Carmen", "Dev"
)
SHORT_ITEM = "Name the capital of Peru."
CJK_ITEM = "小明有三个苹果，他又买了五个，现在一共有几个？"
BENCHMARK_ITEMS = [
    ORIGINAL_ITEM,
    ORIGINAL_ITEM + "!",
    SHORT_ITEM,
    CJK_ITEM,
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    "",
    None,
]

# Document text -> (matching benchmark item ID, whether the match is reparameterised).
CASES = {
    f"{prose(0)} {ORIGINAL_ITEM} {prose(1)}": (0, False),
    f"{prose(2, 40_000)} {ORIGINAL_ITEM}": (0, False),
    ORIGINAL_ITEM.upper().replace(" ", "!!\n"): (0, False),
    ORIGINAL_ITEM.lower(): (0, False),
    ORIGINAL_ITEM.title(): (0, False),
    ORIGINAL_ITEM.replace("so how", "so then how"): (0, False),
    PERTURBED_ITEM: (0, True),
    f"{PERTURBED_ITEM} {ORIGINAL_ITEM}": (0, False),
    "Quiz: Name the capital of Chile": (2, True),
    f"题目：{CJK_ITEM}答案": (3, False),
    " ".join(map(str, range(50))): (4, False),
    # Inconsistent substitutions (one name for two people, or four names for two) must not match.
    WORD_PROBLEM_TEMPLATE.format("Eve", 3, "miles", "Eve", 5, "miles", "Finn", "Gus"): (
        None,
        None,
    ),
    WORD_PROBLEM_TEMPLATE.format(
        "Eve", 3, "miles", "Finn", 5, "hours", "Gus", "Hana"
    ): (None, None),
    WORD_PROBLEM_TEMPLATE.format("Alice", "Bob", 3, "miles", "Bob", 5, 7, "Bob"): (
        None,
        None,
    ),
    "Alice walks 3 miles every morning while Bob sleeps": (None, None),
    " ".join(map(str, range(20, 70))): (None, None),
    prose(3): (None, None),
    "": (None, None),
    None: (None, None),
}


@pytest.fixture(scope="module")
def folder(corpus_of):
    items = [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate(BENCHMARK_ITEMS)
    ]
    return corpus_of(documents=documents(CASES), benchmark=items)


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_matches_items_only_with_consistent_substitutions(
    shuffling_spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    corpus = read_corpus(shuffling_spark, folder)
    flagged_df = flag_contamination(corpus.documents, corpus.benchmark)
    assert collect_by_key(
        flagged_df, "doc_id", "item_id", "reparameterised", "contaminated", "n_items"
    ) == {
        doc_id: (
            item_id,
            reparameterised,
            item_id is not None,
            int(item_id is not None),
        )
        for doc_id, (item_id, reparameterised) in enumerate(CASES.values())
    }


def test_number_words_match_same_placeholders_as_digits(spark, corpus_of):
    template = (
        "She bakes {} cakes and sells {} slices from each, then eats {} slices herself."
    )
    substitutions = [
        ("four", "twelve", "two"),
        ("Nine", "thirty", "six"),
        (7, 15, 3),
        ("no", "thin", "a"),
    ]
    texts = [template.format(*values) for values in substitutions]
    items = [{"item_id": 0, "text": texts[0]}]
    corpus = read_corpus(spark, corpus_of(documents=documents(texts), benchmark=items))
    flagged_df = flag_contamination(corpus.documents, corpus.benchmark)
    assert collect_by_key(flagged_df, "doc_id", "coverage", "reparameterised") == {
        0: (1.0, False),
        1: (1.0, True),
        2: (1.0, True),
        3: (None, None),
    }


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, folder):
    corpus = read_corpus(spark, folder)
    clean_df = drop_contaminated(corpus.documents, corpus.benchmark)
    assert clean_df.columns == corpus.documents.columns
    assert {row.text for row in clean_df.collect()} == {
        text for text in CASES if CASES[text][0] is None
    }
    assert drop_contaminated(
        corpus.documents, corpus.benchmark.limit(0)
    ).count() == len(CASES)


def test_sample_contamination_flags_match_brute_force_search(spark, sample_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].casefold()), ""])

    items = list(map(normalize_text, read_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    flagged_df = queries.benchmark_contamination(spark, sample_dir)
    assert collect_by_key(flagged_df, "doc_id", "contaminated") == expected
