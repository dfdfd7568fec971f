"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Items and documents are normalized to templates that replace those values with typed placeholders
(slots), then hash-joined on sliding token windows. Windows that align an item with one offset in a
document match only if the slot substitutions are consistent: each value in the item maps to a
single value in the document, and distinct names stay distinct.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.frames import (
    left_join_lookup,
    index_range,
    join_on_expression,
    prepare_join_table,
    text_or_empty,
)
from siteledger.sources.tables import literal_rows

_UNSPACED_SCRIPTS = r"\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"
# Matches a word, a number, a unit symbol, or one character of a script written without spaces.
TOKEN_PATTERN = (
    rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]]++"
    rf"|[0-9]++(?:[.,][0-9]++)*+|[$%€£¥₹{_UNSPACED_SCRIPTS}]"
)
NAME_PATTERN = r"^\p{Lu}\p{M}*+\p{Ll}"
# Spelled-out numbers. "One" is excluded because it is often a pronoun.
NUMBER_WORDS = """
    zero two three four five six seven eight nine ten
    eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
    twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of currency, percentage, length, mass, volume, time and speed.
UNITS = """
    $ € £ ¥ ₹ dollar dollars cent cents euro euros rupee rupees % percent
    mm cm km meter meters metre metres centimeter centimeters centimetre centimetres
    kilometer kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
""".split()

# A template is an integer array: these codes for slots, and a hash for each literal word.
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 1, 2, 3

# The Bloom filter over benchmark windows has at most 2 ** BLOOM_WORD_BITS 64-bit words.
BLOOM_WORD_BITS = 21


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding that a document contains a benchmark item."""

    # Window size in tokens. A shorter item forms a single window.
    window: int = 8
    # Minimum literal words for a template match. A window with fewer, such as a row of numbers,
    # matches only on its literal text, and only if it is full length.
    min_words: int = 3
    # Matching windows must cover at least this many of the item's tokens, or this fraction of them.
    enough_tokens: int = 13
    enough_share: float = 0.6
    # Maximum fraction of conflicting substitutions in one alignment.
    max_conflict_share: float = 0.2


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Add a ``contaminated`` flag and ``n_items``, the number of distinct benchmark items matched.

    ``benchmark`` must have ``item_id`` and ``text``. For a contaminated document, ``item_id`` is
    the item with the highest ``coverage``, and ``reparameterised`` is true if its best alignment
    has altered values. Ties prefer an unaltered item, then the lowest id. These three columns are
    null for clean documents.

    Matching ignores punctuation and whitespace, and also finds upper, lower and title case copies.
    Results depend only on the full text, so ids may be null or duplicated. Null and empty texts
    are clean. Items are deduplicated by their tokens, and null or empty items never match. Either
    input may be empty. Existing columns are preserved unless an output column has the same name.
    """
    sort_key = F.struct(-F.col("coverage"), "reparameterised", "item_id", "coverage")
    best_matches = (
        _find_benchmark_matches(docs, benchmark, criteria)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.min(sort_key).alias("best"))
        .select(
            "key", "n_items", "best.item_id", "best.coverage", "best.reparameterised"
        )
    )
    flagged = left_join_lookup(
        docs, _text_hash(), prepare_join_table(best_matches, row_bytes=96)
    )
    return flagged.withColumns(
        {
            "n_items": F.zeroifnull("n_items"),
            "contaminated": F.col("n_items").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    contaminated_keys = (
        _find_benchmark_matches(docs, benchmark, criteria).select("key").distinct()
    )
    return join_on_expression(
        docs,
        _text_hash(),
        prepare_join_table(contaminated_keys, row_bytes=48),
        "left_anti",
    )


def _text_hash() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Return one row per matching pair of distinct text and benchmark item."""
    index = prepare_join_table(
        _build_item_windows(benchmark, criteria), row_bytes=96 + 40 * criteria.window
    )
    # Safe to collect: there are at most criteria.window distinct widths.
    widths = literal_rows(index.select("width").distinct().collect(), {"width": "int"})

    tokenized = docs.select(_text_hash().alias("key"), _tokenize().alias("tokens"))
    templates = tokenized.select(
        "*", F.explode(F.array(_build_template(with_names=True))).alias("template")
    )
    windows = _explode_windows(templates.select("*", F.inline(widths))).select(
        "key",
        F.coalesce(_template_hash(criteria), _window_text_hash()).alias("window"),
        F.col("start").alias("place"),
        _slice_window("tokens").alias("found"),
    )
    substitutions = F.transform(
        "slots",
        lambda slot: F.struct(
            slot["is_name"].alias("is_name"),
            slot["value"].alias("old"),
            _word_hash(F.get("found", slot["at"])).alias("new"),
        ),
    )
    item_cols = ["item", "item_id", "n_tokens"]
    # Each group has at most one distinct row per item window.
    alignments = (
        _apply_bloom_filter(windows, index)
        .join(index, "window")
        .groupBy("key", *item_cols, (F.col("place") - F.col("start")).alias("shift"))
        .agg(
            _collect_array_union(F.expr("sequence(start, start + width - 1)")).alias(
                "covered"
            ),
            _collect_array_union(substitutions).alias("substitutions"),
        )
        .filter(
            _count_substitution_conflicts()
            <= criteria.max_conflict_share * F.size("substitutions")
        )
    )
    has_changes = F.exists("substitutions", lambda sub: sub["old"] != sub["new"])
    return (
        alignments.groupBy("key", *item_cols)
        .agg(
            F.size(_collect_array_union(F.sort_array("covered"))).alias("n_covered"),
            F.min(F.struct(-F.size("covered"), has_changes.alias("changed"))).alias(
                "fullest"
            ),
        )
        .withColumn("coverage", F.col("n_covered") / F.col("n_tokens"))
        .withColumn("reparameterised", F.col("fullest.changed"))
        .filter(
            (F.col("n_covered") >= criteria.enough_tokens)
            | (F.col("coverage") >= criteria.enough_share)
        )
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter windows with a size-bounded Bloom filter built from the index.

    If the index is too large to broadcast, only the windows that pass are shuffled for the join.
    """
    word_index = F.shiftrightunsigned("window", 64 - BLOOM_WORD_BITS).alias("word")
    bitmask = F.expr(
        " | ".join(f"(1L << int((window >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = index.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits_set"))
    probed = windows.withColumn("word", word_index).join(
        F.broadcast(bloom_filter), "word"
    )
    return probed.filter(F.col("bits_set").bitwiseAND(bitmask) == bitmask).select(
        windows.columns
    )


def _build_item_windows(
    benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Build the windows of each distinct benchmark item, along with their slot values.

    Each item gets two templates: one with names as slots, and one with names as literal words to
    match copies that have lost their capitalization.
    """
    items = (
        benchmark.groupBy(_tokenize().alias("tokens"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item": F.xxhash64("tokens"), "n_tokens": F.size("tokens")})
        .filter("n_tokens > 0")
        .withColumn("width", F.least("n_tokens", F.lit(criteria.window)))
    )
    template_variants = F.array(
        _build_template(with_names=True), _build_template(with_names=False)
    )
    slots = F.transform(
        _slice_window("template"),
        lambda code, offset: F.when(
            code.between(NUMBER_SLOT, NAME_SLOT),
            F.struct(
                offset.alias("at"),
                (code == NAME_SLOT).alias("is_name"),
                _word_hash(F.col("tokens")[F.col("start") + offset]).alias("value"),
            ),
        ),
    )
    is_full_width = F.col("width") == criteria.window
    hashes = F.array(
        _template_hash(criteria), F.when(is_full_width, _window_text_hash())
    )
    return (
        _explode_windows(items.withColumn("template", F.explode(template_variants)))
        .withColumn("slots", F.array_compact(slots))
        .withColumn("window", F.explode(F.array_compact(hashes)))
        .select("window", "item", "item_id", "n_tokens", "start", "width", "slots")
        .distinct()
    )


def _tokenize() -> Column:
    # Normalize sharp s to "ss", which is what uppercasing and then lowercasing it produces.
    return F.regexp_extract_all(
        F.replace(text_or_empty(), F.lit("ß"), F.lit("ss")), F.lit(TOKEN_PATTERN), 0
    )


def _word_hash(token: Column) -> Column:
    return F.xxhash64(F.lower(token))


def _build_template(with_names: bool) -> Column:
    def encode_token(token: Column, lowered: Column) -> Column:
        is_number = ((token < ":") & (token >= "0")) | lowered.isin(NUMBER_WORDS)
        slot = F.when(is_number, NUMBER_SLOT).when(lowered.isin(UNITS), UNIT_SLOT)
        if with_names:
            slot = slot.when((token != lowered) & token.rlike(NAME_PATTERN), NAME_SLOT)
        return slot.otherwise(F.xxhash64(lowered))

    return F.zip_with(
        "tokens", F.transform("tokens", lambda token: F.lower(token)), encode_token
    )


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Explode to one row per sliding window of ``width`` tokens, with its ``start`` offset."""
    starts = index_range(F.size("template") - F.col("width") + 1)
    return templates.withColumn("start", F.explode(starts))


def _template_hash(criteria: ContaminationCriteria) -> Column:
    """Hash a window's template, or return null if it has too few literal words to be selective."""
    window = _slice_window("template")
    literal_words = reduce(F.array_remove, (NUMBER_SLOT, UNIT_SLOT, NAME_SLOT), window)
    return F.when(F.size(literal_words) >= criteria.min_words, F.xxhash64(window))


def _window_text_hash() -> Column:
    return _word_hash(F.array_join(_slice_window("tokens"), " "))


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("start") + 1, F.col("width"))


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _count_substitution_conflicts() -> Column:
    """Count conflicts where one item value maps to several values, or several names map to one."""
    substitutions = F.col("substitutions")
    names = F.filter(substitutions, lambda sub: sub["is_name"])
    n_one_to_many = F.size(substitutions) - F.size(
        F.array_distinct(substitutions["old"])
    )
    return n_one_to_many + F.size(names) - F.size(F.array_distinct(names["new"]))
