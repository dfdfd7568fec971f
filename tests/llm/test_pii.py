"""All addresses, numbers and credentials in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from siteledger.llm import queries
from siteledger.llm.pii import PiiScanner, redact_personal_data
from tests.comparing import collect_by_key
from tests.llm.building import read_rows


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(doubled[n] if i % 2 else n for i, n in enumerate(reversed(digits))) % 10
        == 0
    )


# Base PII kind -> (regex, validator that each match must pass).
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda card: 13 <= len(extract_digits(card)) <= 19
        and passes_luhn(extract_digits(card)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 9 <= len(extract_digits(phone)) <= 15,
    ),
}


def find_regex_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_anchor_expansion_matches_reference_regexes():
    rng = random.Random(0)
    scanner = PiiScanner(PATTERNS)
    seen_kinds = set()
    fragments = [
        *"@@..+ -(a0İ🏭\n",
        "1.",
        "25",
        "256",
        "4111",
        "+49",
        "x.y",
        "1111 1111",
        "007.",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(fragments, 6), k=rng.randint(0, 25)))
        expected = find_regex_spans(text)
        assert [
            span for span in scanner.spans(text) if span.kind in PATTERNS
        ] == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(PATTERNS)


def test_sample_base_span_counts_and_digests_match_reference_regexes(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for document in read_rows(sample_dir, "documents"):
        row, spans = rows_by_id[document["doc_id"]], find_regex_spans(document["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("🏭 a.b@mail.example.com.", "🏭 [EMAIL]."),
        ("at 192.0.2.1, not 192.0.2.256", "at [IP], not 192.0.2.256"),
        ("4111-1111-1111-1111; 4111111111111112", "[CARD]; 4111111111111112"),
        ("call +1 (555) 555-0100.", "call [PHONE]."),
        ("4111 1111 1111 1111 12/29", "[EMBEDDED_CARD] 12/29"),
        ("+1 555 555-0100 4111111111111111", "[EMBEDDED_PHONE] [EMBEDDED_CARD]"),
        ("TEL: (555) 555-0100, hotel 5555550100", "TEL: [TELEPHONE], hotel 5555550100"),
        (
            "ftp://ann:hunter2@host/ http://host/",
            "ftp://[CREDENTIALS]@host/ http://host/",
        ),
        ("Account No. 12 345 678; account 42", "Account No. [ACCOUNT]; account 42"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC", "IBAN: [IBAN] BIC"),
        ("IBAN: GB83 WEST 1234 5698 7654 32", "IBAN: GB83 WEST 1234 5698 7654 32"),
        ('my_token = "0123abcd4567"', 'my_token = "[SECRET]"'),
        ("the secret: patience", "the secret: patience"),
        ("root@192.0.2.1.example.org", "[EMAIL]"),
    ],
)
def test_replaces_pii_with_placeholders(text, redacted):
    assert PiiScanner().redact(text) == redacted


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("from 2001:DB8::8a2e:370:7334: refused", "from [IPV6]: refused"),
        (
            "source:2001:db8:0:0:0:0:2:1, [2001:db8::1]:443",
            "source:[IPV6], [[IPV6]]:443",
        ),
        ("(https://example.org/users/ann).", "([PROFILE_URL])."),
        (
            "HTTP://example.org/~ann/cv, https://example.org/@ann!",
            "[PROFILE_URL], [PROFILE_URL]!",
        ),
        (
            "https://example.org/stop?list=3&email=ann%40example.org#top",
            "[PROFILE_URL]",
        ),
        ("221B Example Street, then 350 5th Avenue", "[STREET], then [STREET]"),
        ("🏭 at 7 OLD MILL POND ROAD.", "🏭 at [STREET]."),
    ],
)
def test_redacts_exact_spans_of_ipv6_profile_urls_and_street_addresses(text, redacted):
    assert PiiScanner().redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "at 12:30:45, rows[1::2], std::abs, ::1 and 2001:db8::1::2",
        "https://example.org/users/ https://example.org/~ https://example.org/?user= https://",
        "Example Street, 12 Example Streets, a 2 lane road, 3 cars on Example Road",
        " Road, 12 Road, 123456 Example Lane, 1 One Two Three Four Avenue",
    ],
)
def test_no_false_positives_on_address_like_text(text):
    assert PiiScanner().spans(text) == []


@pytest.mark.parametrize(
    "scrap",
    [
        "1",
        "1.",
        "+1",
        "a@",
        "@a.",
        "token=",
        "iban ",
        "://",
        "tel ",
        ":a",
        "http://",
        " Road",
    ],
)
def test_detects_pii_after_many_repeated_anchors(scrap):
    assert PiiScanner().redact(scrap * 30_000 + "\na@b.example").endswith("\n[EMAIL]")


def test_dataframe_redaction_preserves_nulls_and_clean_text(docs_of):
    redacted_df = redact_personal_data(docs_of([None, "", "plain 3.5", "a@b.example"]))
    assert collect_by_key(redacted_df, "doc_id", "text") == {
        0: None,
        1: "",
        2: "plain 3.5",
        3: "[EMAIL]",
    }
