"""Counts that describe a text, computed within its row by built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.columns import alias_columns
from siteledger.llm.frames import index_range, let, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
REPEAT_WINDOW = 3

_POSITION_BITS = 30


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add exact counts over each whole text. All are 0 for a null or empty one.

    * ``n_words``: runs of characters other than ASCII white space;
    * ``word_chars``: the code points in those words;
    * ``n_symbols``, ``n_capitals``: characters among ``#*$%&|<>``, and upper-case letters;
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those that equal an earlier line;
    * ``n_repeat_words``: words within a three-word window that occurs more than once.

    Nothing is shuffled, and a text of n words takes time n log n however much it repeats itself.
    """
    text = text_or_empty()
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *alias_columns(
                {name: value.cast("bigint") for name, value in values.items()}
            )
        )

    record = let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )
    return with_struct_fields(docs, record)


def _count_repeated_words(words: Column) -> Column:
    """Sorting plain numbers finds the windows that may repeat; only those are compared as text."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    hash_and_start = F.transform(
        index_range(F.size(words) - (REPEAT_WINDOW - 1)),
        lambda start: F.shiftleft(F.xxhash64(*window(start)), _POSITION_BITS) + start,
    )
    suspects = F.transform(
        _filter_to_duplicate_keys(
            hash_and_start, lambda packed: F.shiftright(packed, _POSITION_BITS)
        ),
        lambda packed: packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"),
    )
    spelled = F.transform(
        suspects,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("text"), at.alias("start")
        ),
    )
    starts = _filter_to_duplicate_keys(spelled, lambda each: each["text"])["start"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Items must sort by their key first."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(F.get(ordered, at + 1)))
            | (key(item) == key(F.get(ordered, at - 1))),
        )

    return let(F.sort_array(items), beside_an_equal)
