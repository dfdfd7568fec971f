from __future__ import annotations

import random

from siteledger.llm import definitions, frames, queries
from siteledger.llm.url_filters import apply_url_rules
from siteledger.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.building import fetch_rows

RULES_SCHEMA = dict.fromkeys(("host", "path", "verdict"), "string")

# Synthetic URL -> expected (host, path, matched rule, verdict).
CASES = {
    "https://A.Example.COM/en/x?q=/fr/#y": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?x=/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://É.net/fr/\n://b.org/": ("É.net", "/fr/\n://b.org/", "net/fr/", "block"),
    "://net/es/": ("net", "/es/", "net/es/", "block"),
    "http://.net./es/": (".net.", "/es/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def collect_verdicts(spark, urls, rules, **options):
    pages_df = literal_table(spark, [[url] for url in urls], {"url": "string"})
    verdicts_df = apply_url_rules(
        pages_df, literal_table(spark, rules, RULES_SCHEMA), **options
    )
    return collect_by_key(verdicts_df, "url", "rule", "verdict")


def test_default_rules_return_expected_verdicts(spark, corpus_of):
    corpus_dir = corpus_of(
        pages=[{"page_id": page_id, "url": url} for page_id, url in enumerate(CASES)]
    )
    expected = [(page_id, *case) for page_id, case in enumerate(CASES.values())]
    assert_same_rows(queries.url_verdicts(spark, corpus_dir).collect(), expected)
    assert_same_rows(fetch_rows(corpus_dir, definitions.URL_VERDICTS_SQL), expected)


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    expected = fetch_rows(sample_dir, definitions.URL_VERDICTS_SQL)
    assert_same_rows(queries.url_verdicts(spark, sample_dir).collect(), expected)


def test_hash_prefix_collisions_and_shuffle_joins_do_not_affect_verdicts(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    expected = {}
    for host, path in (make_host_and_path() for _ in range(400)):
        matches = [
            (len(suffix + prefix), verdict == "block", suffix + prefix, verdict)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected[f"http://{host}{path}"] = (
            max(matches)[2:] if matches else (None, "block")
        )
    assert (
        collect_verdicts(
            shuffling_spark, expected, rules, default="block", prefix_bytes=1
        )
        == expected
    )


def test_block_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("b.org", "/", None),
    ]
    long_url = "http://" + "x." * 20_000 + "a.org" + "/y" * 20_000
    assert collect_verdicts(
        spark, ["http://a.org", long_url, "http://b.org/", None], rules
    ) == {
        "http://a.org": ("a.org", "block"),
        long_url: ("a.org", "block"),
        "http://b.org/": (None, "allow"),
        None: (None, "allow"),
    }


def test_uses_default_verdict_when_there_are_no_rules(spark):
    assert collect_verdicts(spark, ["http://a.org/"], []) == {
        "http://a.org/": (None, "allow")
    }
