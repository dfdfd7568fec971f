"""Strict parsing of CSV order files from site offices. Invalid lines are flagged, never fatal.

Spark's CSV reader is too permissive to validate lines during ingestion: it accepts unclosed
quotes, ``+5`` and ``1,24,500.00``. Lines are therefore split and cast with column expressions,
following the declared order schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.columns import PRICE_TYPE
from siteledger.sources.schemas import ORDER_COLUMNS

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NO_KEY = "no_key"

HEADER_PREFIX = "po_id,"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
# A field is either fully quoted, with inner quotes doubled, or contains no quotes.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
BARE_TEXT = r'[^",]*+'
ANY_FIELD_PATTERN = f'(?:"{QUOTED_TEXT}"|{BARE_TEXT})'

# Required text format for each declared type.
VALUE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"-?[0-9]++",
    PRICE_TYPE: r"-?[0-9]++(?:\.[0-9]{1,2})?",
}
TYPED_FIELD_PATTERNS = {
    data_type: f'(?:"(?:{pattern})?"|(?:{pattern})?)'
    for data_type, pattern in VALUE_PATTERNS.items()
}


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed order columns and a ``flaw`` error code, which is null for valid lines.

    Headers and empty lines are dropped. Values are not trimmed, and empty fields become null.
    """
    line_text = F.col("line_text")
    fields = F.col("fields")
    matches_schema = line_text.rlike(_build_line_pattern(TYPED_FIELD_PATTERNS))
    # Exploding a one-element array stops Spark from inlining the split into each downstream filter.
    split_df = lines_df.filter(
        (line_text != "") & ~line_text.startswith(HEADER_PREFIX)
    ).withColumn(
        "fields", F.explode(F.array(F.when(matches_schema, _split_fields(line_text))))
    )

    typed_columns, cast_failed = {}, F.lit(False)
    for index, (name, data_type) in enumerate(ORDER_COLUMNS.items()):
        field = F.get(fields, index)
        if data_type in VALUE_PATTERNS:
            typed_columns[name] = F.when(field != "", field.try_cast(data_type))
            cast_failed |= (field != "") & F.col(name).isNull()
        else:
            typed_columns[name] = F.when(
                field != "", F.replace(field, F.lit('""'), F.lit('"'))
            )

    error_code = (
        F.when(fields.isNull() & ~line_text.rlike(_build_line_pattern({})), MALFORMED)
        .when(fields.isNull() | cast_failed, BAD_VALUE)
        .when(F.col("po_id").isNull(), NO_KEY)
    )
    return split_df.withColumns(typed_columns).select(
        *lines_df.columns, error_code.alias("flaw"), *ORDER_COLUMNS
    )


def _build_line_pattern(patterns_by_type: Mapping[str, str]) -> str:
    fields_pattern = ",".join(
        patterns_by_type.get(data_type, ANY_FIELD_PATTERN)
        for data_type in ORDER_COLUMNS.values()
    )
    return rf"\A{fields_pattern}\z"


def _split_fields(line_text: Column) -> Column:
    """Split a well-formed line into fields and strip their enclosing quotes."""
    field_pattern = f'"?+((?<="){QUOTED_TEXT}|{BARE_TEXT})"?,'
    unquoted_fields = F.regexp_extract_all(
        F.concat(line_text, F.lit(",")), F.lit(field_pattern), 1
    )
    return F.when(line_text.contains('"'), unquoted_fields).otherwise(
        F.split(line_text, ",")
    )
