"""Match URLs against allowlists and blocklists of any size.

Each URL is expanded into the candidate expressions a rule could match: a host suffix plus a path
prefix. Candidates are equi-joined to the rules on a SHA-256 hash prefix, and each match is then
verified against the full digest.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.frames import left_join_lookup, prepare_join_table, let
from siteledger.sources.tables import literal_rows

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its
    path is a prefix of the URL's. The longest rule wins; ties go to block rules, then to the rule that
    sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lowercased. A URL that is null or has no ``://`` gets an empty host and path and matches no rule.
    Duplicate rows get the same verdict. URLs of any length are expanded only to the host depths and
    path lengths present in the rules. A null rule path is treated as empty, and rules with no host or
    an invalid verdict are ignored. Either table may be empty.
    Input columns are preserved unless an output column has the same name.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(f"default must be one of {VERDICTS}, and prefix_bytes 1 to 7")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    url_key = F.concat("host", "path")

    rule_index = _build_rule_index(rules, prefix_bytes)
    depths, prefix_specs = _rule_depths_and_lengths(rule_index)
    candidates = (
        parsed.select(
            url_key.alias("key"),
            "path",
            F.explode(_host_suffixes(depths)).alias("suffix"),
        )
        .select(
            "key", "suffix", F.explode(_path_prefixes(prefix_specs)).alias("prefix")
        )
        .select("key", _url_digest("suffix", "prefix").alias("found"))
        .withColumn("short_hash", _hash_prefix("found", prefix_bytes))
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches = (
        candidates.join(rule_index, "short_hash")
        # Use startswith: an equality would become a second join key and widen the hash table's keys.
        .filter(F.col("found").startswith(F.col("digest")))
        .groupBy("key")
        .agg(F.max(precedence).alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )
    row_bytes = F.octet_length("key") + F.octet_length("rule") + 64
    joined = left_join_lookup(
        parsed, url_key, prepare_join_table(best_matches, row_bytes)
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate the valid rules and add each one's digest and hash prefix."""
    valid_rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_blocked = F.bool_or(F.col("verdict") == "block")
    rule_index = (
        valid_rules.groupBy(host.alias("host"), path.alias("path"))
        .agg(F.when(is_blocked, "block").otherwise("allow").alias("verdict"))
        .withColumns(
            {"rule": F.concat("host", "path"), "digest": _url_digest("host", "path")}
        )
        .withColumn("short_hash", _hash_prefix("digest", prefix_bytes))
    )
    return prepare_join_table(rule_index, F.octet_length("rule") + 128)


def _rule_depths_and_lengths(rule_index: DataFrame) -> tuple[Column, Column]:
    """Collect the rules' distinct host depths and path lengths. The longest rule bounds their count."""
    depths, prefix_specs = rule_index.agg(
        F.collect_set(F.struct(F.size(F.split("host", r"\.")))),
        F.collect_set(F.struct(F.length("path"), F.col("path").endswith("/"))),
    ).first()
    return (
        literal_rows(sorted(depths), {"labels": "int"}),
        literal_rows(sorted(prefix_specs), {"length": "int", "at_slash": "boolean"}),
    )


def _host_suffixes(depths: Column) -> Column:
    def build_suffixes(labels: Column) -> Column:
        valid_depths = F.filter(depths["labels"], lambda depth: depth <= F.size(labels))
        return F.transform(
            valid_depths,
            lambda depth: F.array_join(F.slice(labels, -depth, depth), "."),
        )

    return let(F.split("host", r"\."), build_suffixes)


def _path_prefixes(prefix_specs: Column) -> Column:
    def can_match(spec: Column) -> Column:
        trailing_slash_matches = (
            F.left("path", spec["length"]).endswith("/") == spec["at_slash"]
        )
        return (spec["length"] <= F.length("path")) & trailing_slash_matches

    return F.transform(
        F.filter(prefix_specs, can_match), lambda spec: F.left("path", spec["length"])
    )


def _url_digest(host_col: str, path_col: str) -> Column:
    # Hosts never contain "?", so distinct host and path pairs never concatenate to the same string.
    return F.sha2(F.concat(host_col, F.lit("?"), path_col), 256)


def _hash_prefix(digest_col: str, prefix_bytes: int) -> Column:
    return F.conv(F.substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast("bigint")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
