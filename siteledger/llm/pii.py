"""Finding and masking personal data by anchor expansion.

One Aho-Corasick pass over a text finds the few places where personal data can be: at-signs, digits,
URL schemes and cue words. Only there does a parser work out the boundaries and check the value.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.llm import pii_parsers as parsers
from siteledger.llm.frames import apply_text_udf


class Detector(NamedTuple):
    # Must be lowercase; matching is case-insensitive.
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], parsers.Match | None]
    # Finds values inside a match that failed validation. They are reported as ``embedded_<kind>``.
    salvage: Callable[[str, parsers.Match], Iterator[tuple[int, int]]] | None = None


class Span(NamedTuple):
    kind: str
    start: int
    end: int


DETECTORS = {
    "email": Detector(["@"], parsers.email),
    "ip": Detector([f".{digit}" for digit in string.digits], parsers.ip_address),
    "card": Detector(string.digits, parsers.card_number, parsers.cards_within),
    "phone": Detector(
        [f"+{digit}" for digit in string.digits],
        parsers.phone_number,
        parsers.phone_within,
    ),
    "account": Detector(
        ["account", "account no", "account number", "acct", "a/c", "a/c no", "ssn"],
        parsers.account_number,
    ),
    "credentials": Detector(["://"], parsers.url_credentials),
    "iban": Detector(["iban"], parsers.iban),
    "ipv6": Detector(
        [f":{digit}" for digit in "0123456789abcdef"], parsers.ipv6_address
    ),
    "profile_url": Detector(["http://", "https://"], parsers.profile_url),
    "secret": Detector(
        ["password", "passwd", "secret", "token", "api_key", "api key", "apikey"],
        parsers.secret,
    ),
    "street": Detector(
        [" street", " road", " avenue", " lane", " boulevard"], parsers.street_address
    ),
    "telephone": Detector(
        ["tel", "telephone", "phone", "mobile", "fax"], parsers.local_phone_number
    ),
}


class PiiScanner:
    """Finds the given kinds of personal data in one text at a time."""

    def __init__(self, kinds: Collection[str] = DETECTORS) -> None:
        if not kinds or not set(kinds) <= set(DETECTORS):
            raise ValueError(f"choose kinds among {', '.join(DETECTORS)}")
        self.detectors = {
            kind: detector for kind, detector in DETECTORS.items() if kind in kinds
        }
        self.automaton = ahocorasick.Automaton()
        for kind, detector in self.detectors.items():
            for anchor in detector.anchors:
                self.automaton.add_word(anchor, (kind, len(anchor)))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in self.detectors}
        embedded: list[Span] = []
        cursors = dict.fromkeys(self.detectors, 0)
        # Lowercase only ASCII letters to preserve character offsets.
        for last, (kind, length) in self.automaton.iter(text.encode().lower().decode()):
            start = last + 1 - length
            detector = self.detectors[kind]
            if start >= cursors[kind] and (
                match := detector.parse(text, start, last + 1, cursors[kind])
            ):
                cursors[kind] = match.end
                if match.valid:
                    spans_by_kind[kind].append(Span(kind, match.start, match.end))
                elif detector.salvage:
                    ranges = detector.salvage(text, match)
                    embedded += (Span(f"embedded_{kind}", *bounds) for bounds in ranges)
        return [span for spans in spans_by_kind.values() for span in spans] + sorted(
            embedded
        )

    def redact(self, text: str) -> str:
        parts, cursor = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame, kinds: Collection[str] = DETECTORS
) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start`` and ``end`` of all personal data in each text.

    Positions count code points from 0, and the end is exclusive. Spans are ordered by kind, as in
    ``DETECTORS`` with the embedded ones last, and then by start. Those of one kind are leftmost and
    never overlap; spans of different kinds may.

    A null or empty text has no spans, and time is linear in the length of a long one. Repeated rows
    get equal spans, and an empty table gives no rows. Other columns stay.
    """
    result_type = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn(
        "pii_spans", apply_text_udf(docs, PiiScanner(kinds).spans, result_type)
    )


def redact_personal_data(
    docs: DataFrame, kinds: Collection[str] = DETECTORS
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the earliest span (longest on ties).
    Null text stays null, and no rows are dropped.
    """
    redacted = apply_text_udf(docs, PiiScanner(kinds).redact, "string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))
