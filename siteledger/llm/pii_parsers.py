"""Local parsers that expand an anchor in a text into a span of personal data, and validate it.

Each takes the text, the anchor's range and the position up to which earlier matches of its kind
have used the text. It reads outwards from the anchor, and never backtracks.
"""

from __future__ import annotations

import string
from collections.abc import Container, Iterator
from ipaddress import AddressValueError, IPv6Address
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import parse_qs

DIGITS = frozenset(string.digits)
ALPHANUMERIC = frozenset(string.ascii_letters) | DIGITS
EMAIL_LOCAL_CHARS = ALPHANUMERIC | frozenset("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | frozenset("-")
DIGIT_SEPARATORS = frozenset(" -")
PHONE_PUNCTUATION = frozenset(" ().-")
PHONE_CHARS = DIGITS | PHONE_PUNCTUATION
USER_INFO_CHARS = EMAIL_LOCAL_CHARS | frozenset("~!$&*,;=:")
SECRET_CHARS = ALPHANUMERIC | frozenset("_+/=-!@#$%^&*")
IBAN_CHARS = frozenset(string.ascii_uppercase) | DIGITS
IPV6_CANDIDATE_CHARS = ALPHANUMERIC | frozenset(":")
SENTENCE_PUNCTUATION = frozenset(".,;:!?")
URL_CHARS = USER_INFO_CHARS | frozenset("/?#@")
# Path segments that precede a user handle, and query keys whose value identifies a person.
PROFILE_SEGMENTS = frozenset(
    {"u", "user", "users", "profile", "profiles", "member", "members"}
)
PII_QUERY_KEYS = frozenset(
    {"user", "username", "user_id", "uid", "email", "session", "session_id"}
)
MAX_STREET_NAME_WORDS = 3
# Digit group lengths of common card number formats.
CARD_LAYOUTS = [(4, 4, 4, 4), (4, 6, 5), *((length,) for length in range(13, 20))]
# Characters allowed between a keyword such as "password" and its value.
KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")


class Match(NamedTuple):
    """The range that a parser has used up, and whether it holds personal data."""

    start: int
    end: int
    valid: bool


def email(text: str, at: int, after: int, used: int) -> Match | None:
    """Parse an email address around an at-sign: a local part and two or more host labels."""
    start = _find_run_start(text, at, EMAIL_LOCAL_CHARS, used)
    end, n_labels = _scan_dotted_runs(text, after, HOST_LABEL_CHARS, most=len(text))
    return Match(start, end, True) if start < at and n_labels >= 2 else None


def ip_address(text: str, dot: int, _after: int, used: int) -> Match | None:
    """Parse an IPv4 address around a dot followed by a digit; valid if no octet exceeds 255."""
    start = _find_run_start(text, dot, DIGITS, used)
    end, n_octets = _scan_dotted_runs(text, start, DIGITS, most=4)
    if n_octets < 4:
        return None
    octets = [octet.lstrip("0") for octet in text[start:end].split(".")]
    return Match(
        start, end, all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    )


def ipv6_address(text: str, colon: int, after: int, used: int) -> Match:
    """Parse an IPv6 address of three or more groups around a colon, skipping any ``label:``."""
    start = _find_run_start(text, colon, IPV6_CANDIDATE_CHARS, used)
    end = _find_run_start(
        text, _find_run_end(text, after, IPV6_CANDIDATE_CHARS), ":", after
    )
    if not _is_ipv6(text[start:end]):
        start = text.index(":", start) + 1
    return Match(start, end, _is_ipv6(text[start:end]))


def street_address(text: str, space: int, after: int, used: int) -> Match | None:
    """Parse the house number and capitalised name that precede a suffix such as "Street"."""
    if text[space + 1].islower() or text[after : after + 1].isalnum():
        return None
    end = space
    for n_name_words in range(MAX_STREET_NAME_WORDS + 1):
        start = _find_run_start(text, end, ALPHANUMERIC, used)
        if n_name_words and _is_house_number(text[start:end]):
            return Match(start, after, True)
        if not used < start < end or text[start].islower() or text[start - 1] != " ":
            break
        end = start - 1
    return None


def card_number(text: str, start: int, _after: int, _used: int) -> Match:
    """Parse an optionally grouped card number; valid if 13 to 19 digits pass the Luhn check."""
    end = _find_grouped_digits_end(text, start)
    digits = _extract_digits(text[start:end])
    return Match(start, end, 13 <= len(digits) <= 19 and _passes_luhn(digits))


def phone_number(text: str, plus: int, after: int, _used: int) -> Match | None:
    """Parse a phone number starting with a plus sign and a digit; valid with 9 to 15 digits."""
    end = _find_phone_end(text, after)
    return (
        Match(plus, end, 9 <= len(_extract_digits(text[plus:end])) <= 15)
        if end >= after + 2
        else None
    )


def cards_within(text: str, failed: Match) -> Iterator[tuple[int, int]]:
    """Yield ranges of standard-format card numbers adjacent to other digits, such as a date."""
    groups = list(_iter_digit_groups(text, failed))
    lengths = [end - start for start, end in groups]
    last_end = 0
    for i, (start, _) in enumerate(groups):
        for layout in CARD_LAYOUTS:
            if start >= last_end and tuple(lengths[i : i + len(layout)]) == layout:
                _, end = groups[i + len(layout) - 1]
                # Payment cards begin with a digit from 3 to 6, which rules out lists of years.
                if text[start] in "3456" and _passes_luhn(
                    _extract_digits(text[start:end])
                ):
                    yield start, end
                    last_end = end


def phone_within(text: str, failed: Match) -> Iterator[tuple[int, int]]:
    """Yield the range of the longest phone number at the start of a match with too many digits."""
    n_digits, last_end = 0, None
    for start, end in _iter_digit_groups(text, failed):
        n_digits += end - start
        if 9 <= n_digits <= 15:
            last_end = end
    if last_end:
        yield failed.start, last_end


def url_credentials(text: str, _scheme: int, start: int, _used: int) -> Match | None:
    """Parse the ``user:password`` between a URL's ``://`` and an at-sign."""
    end = _find_run_end(text, start, USER_INFO_CHARS)
    _, _, password = text[start:end].partition(":")
    return Match(start, end, True) if password and text.startswith("@", end) else None


def profile_url(text: str, scheme: int, after: int, _used: int) -> Match:
    """Parse a full HTTP(S) URL; valid if its path or query string identifies a person."""
    end = _find_run_start(
        text, _find_run_end(text, after, URL_CHARS), SENTENCE_PUNCTUATION, after
    )
    location, _, query = text[after:end].lower().partition("#")[0].partition("?")
    has_handle = any(
        segment.lstrip("~@") and (segment[0] in "~@" or parent in PROFILE_SEGMENTS)
        for parent, segment in pairwise(location.split("/"))
    )
    return Match(
        scheme, end, has_handle or not PII_QUERY_KEYS.isdisjoint(parse_qs(query))
    )


def local_phone_number(text: str, cue: int, after: int, _used: int) -> Match | None:
    """Parse a phone number without a country code after a keyword; valid with 7 to 15 digits."""
    start = _find_value_start(text, cue, after)
    if start is None:
        return None
    end = _find_phone_end(text, start)
    return Match(start, end, 7 <= len(_extract_digits(text[start:end])) <= 15)


def account_number(text: str, cue: int, after: int, _used: int) -> Match | None:
    """Parse an optionally grouped account number after a keyword; valid with 6 to 20 digits."""
    start = _find_value_start(text, cue, after)
    if start is None:
        return None
    end = _find_grouped_digits_end(text, start)
    ends_at_boundary = text[end : end + 1] not in ALPHANUMERIC
    is_valid = ends_at_boundary and 6 <= len(_extract_digits(text[start:end])) <= 20
    return Match(start, end, is_valid) if end > start else None


def iban(text: str, cue: int, after: int, _used: int) -> Match | None:
    """Parse the longest IBAN after a keyword: 15 to 34 characters that pass the mod-97 check."""
    start = _find_value_start(text, cue, after)
    if start is None:
        return None
    candidate, position, longest_match = "", start, None
    while (end := _find_run_end(text, position, IBAN_CHARS)) > position:
        candidate += text[position:end]
        if len(candidate) > 34:
            break
        numeric = "".join(
            str(int(character, 36)) for character in candidate[4:] + candidate[:4]
        )
        if len(candidate) >= 15 and candidate[:2].isalpha() and int(numeric) % 97 == 1:
            longest_match = Match(start, end, True)
        position = end + text.startswith(" ", end)
    return longest_match


def secret(text: str, cue: int, after: int, _used: int) -> Match | None:
    """Parse a secret after a keyword and ``=`` or ``:``.

    It is valid if it has at least eight characters and contains both letters and digits.
    """
    start = _find_value_start(text, cue, after)
    if start is None or not {"=", ":"} & set(text[after:start]):
        return None
    end = _find_run_end(text, start, SECRET_CHARS)
    value = text[start:end]
    has_letters_and_digits = any(map(str.isalpha, value)) and any(
        map(str.isdigit, value)
    )
    return Match(start, end, len(value) >= 8 and has_letters_and_digits)


def _find_value_start(text: str, cue: int, after: int) -> int | None:
    """Return the value's start offset, or None if the keyword is not a standalone word."""
    start = _find_run_end(text, after, KEYWORD_SEPARATORS)
    return (
        start if start > after and (cue == 0 or not text[cue - 1].isalnum()) else None
    )


def _find_run_start(
    text: str, position: int, allowed: Container[str], lower_bound: int
) -> int:
    while position > lower_bound and text[position - 1] in allowed:
        position -= 1
    return position


def _find_run_end(text: str, position: int, allowed: Container[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_dotted_runs(
    text: str, start: int, allowed: Container[str], most: int
) -> tuple[int, int]:
    """Scan up to ``most`` runs separated by single dots; return the end offset and run count."""
    end = _find_run_end(text, start, allowed)
    count = int(end > start)
    while (
        0 < count < most
        and text.startswith(".", end)
        and text[end + 1 : end + 2] in allowed
    ):
        end = _find_run_end(text, end + 1, allowed)
        count = count + 1
    return end, count


def _find_grouped_digits_end(text: str, start: int) -> int:
    """Return the end offset of digit groups separated by single spaces or hyphens."""
    end = _find_run_end(text, start, DIGITS)
    while (
        start < end < len(text) - 1
        and text[end] in DIGIT_SEPARATORS
        and text[end + 1] in DIGITS
    ):
        end = _find_run_end(text, end + 1, DIGITS)
    return end


def _find_phone_end(text: str, start: int) -> int:
    """Return the offset after the last digit in a run of digits and phone punctuation."""
    return _find_run_start(
        text, _find_run_end(text, start, PHONE_CHARS), PHONE_PUNCTUATION, start
    )


def _iter_digit_groups(text: str, match: Match) -> Iterator[tuple[int, int]]:
    position = match.start
    while position < match.end:
        end = _find_run_end(text, position, DIGITS)
        if end > position:
            yield position, end
        position = end + 1


def _extract_digits(text: str) -> str:
    return "".join(filter(DIGITS.__contains__, text))


def _is_ipv6(value: str) -> bool:
    try:
        IPv6Address(value)
    except AddressValueError:
        return False
    # Fewer than three groups indicates a local address, or source code such as the slice 1::2.
    return sum(map(bool, value.split(":"))) >= 3


def _is_house_number(word: str) -> bool:
    number = word[:-1] if word[-1:].isalpha() else word
    return number.isdigit() and len(number) <= 5


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
