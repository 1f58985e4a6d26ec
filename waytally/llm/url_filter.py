"""Allow or block URLs based on a few manual rules and a large blocklist, using only Spark expressions.

The blocklist is compiled into a Bloom filter cascade over all lookup keys of the corpus URLs. Classifying a URL is then
an exact membership test during the scan, with no join or shuffle regardless of host skew.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    explode,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from waytally.llm.bloom_cascade import FilterTooLargeError, build_cascade
from waytally.llm.columns import bind_once
from waytally.operators.joins import salted_join

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?`, `#` or the end; empty if absent."""
    return _ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path between the host and `?`, `#` or the end; empty if absent."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def classify_urls(
    pages: DataFrame, blocklist: DataFrame, rules: Iterable[Rule] = ()
) -> DataFrame:
    """Classify each page's `url`, returning `page_id`, `host`, `path`, the matching `rule`, `verdict` and `listed`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is blocked when it
    is on the blocklist. A blocklist `entry` is either a domain, including its subdomains, or a host with an exact path.
    Blocklist matching ignores the URL's user info, port and trailing dot in the host.

    Null URLs and URLs without `://` have an empty host and path and are allowed. Null, empty and duplicate entries have
    no effect, and rows are classified independently. Empty input returns no rows, and extra columns are ignored.
    """
    urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    entry_url = concat(lit("://"), trim("entry"))
    entries = blocklist.select(
        _normalize_host(url_host(entry_url)).alias("domain"),
        url_path(entry_url).alias("path"),
    )
    blocklist_keys = entries.filter(col("domain") != "").select(
        concat("domain", "path").alias("key")
    )
    keys = _keys(
        most_labels=entries.agg(F.max(regexp_count("domain", lit(r"\."))) + 1).first()[
            0
        ]
        or 1
    )
    try:
        cascade = build_cascade(blocklist_keys, urls.select(explode(keys).alias("key")))
        urls = urls.withColumn(
            "listed", exists(keys, lambda key: cascade.contains(key))
        )
    except FilterTooLargeError:
        urls = _match_blocklist_by_join(urls, keys, blocklist_keys)

    best_rule = _longest_matching_rule(rules)
    verdict = coalesce(best_rule["verdict"], when(col("listed"), "block"), lit("allow"))
    return urls.select(
        "page_id",
        "host",
        "path",
        best_rule["rule"].alias("rule"),
        verdict.alias("verdict"),
        "listed",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _keys(most_labels: int) -> Column:
    """Return a URL's blocklist lookup keys: domain suffixes of up to `most_labels` labels, plus its host and path."""

    def build_lookup_keys(host: Column) -> Column:
        depths = sequence(
            lit(1), least(regexp_count(host, lit(r"\.")) + 1, lit(most_labels))
        )
        domains = transform(
            depths,
            lambda depth: call_function("substring_index", host, lit("."), -depth),
        )
        return array_append(domains, concat(host, "path"))

    return bind_once(_normalize_host(col("host")), build_lookup_keys)


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    best_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", rule)
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"rule {rule} must allow or block")
        in_domain = concat(lit("."), "host").endswith(
            _ascii_lower(lit(f".{rule.host}"))
        )
        rule_struct = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_rule = best_rule.when(
            in_domain & col("path").startswith(rule.path), rule_struct
        )
    return best_rule


def _match_blocklist_by_join(
    urls: DataFrame, keys: Column, blocklist_keys: DataFrame
) -> DataFrame:
    """Compute `listed` with salted joins when the cascade is too large to send to each task (millions of entries)."""
    lookups = urls.select("host", "path").distinct().withColumn("key", explode(keys))
    lookups = lookups.withColumn("address", xxhash64("host", "path"))
    matches = (
        salted_join(lookups, blocklist_keys.distinct(), ["key"], "address")
        .select("host", "path")
        .distinct()
    )
    flagged_urls = salted_join(
        urls,
        matches.withColumn("listed", lit(True)),
        ["host", "path"],
        "page_id",
        "left",
    )
    return flagged_urls.fillna({"listed": False})
