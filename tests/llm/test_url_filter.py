"""Test URL verdicts against hand-written cases and reference SQL, and check the Bloom filter cascade is exact."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, concat, count_if, lit

from tests.llm.corpus import (
    get_physical_plan,
    run_duckdb_query,
    table,
    tuples,
    sort_rows,
    write_corpus,
)
from waytally.llm import bloom_cascade
from waytally.llm.bloom_cascade import build_cascade
from waytally.llm.jobs import load_reference_sql, url_verdicts
from waytally.llm.url_filter import Rule, classify_urls

# Synthetic URLs, each with its expected host, path, rule and verdict.
URL_TEST_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/x", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?x=/", "a.net", "", None, "allow"),
    ("http://planet/x", "planet", "/x", None, "allow"),
    (
        "HTTP://M.Example.NET/en/1#/de/",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "http://example.com/de/?to=http://a.org/fr/",
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("http://ÉTÉ.org/fr/é\n", "ÉtÉ.org", "/fr/é\n", "org/fr/", "allow"),
    (
        "http://spam-farm.example.org/fr/1",
        "spam-farm.example.org",
        "/fr/1",
        "org/fr/",
        "allow",
    ),
    (
        "http://a.b.spam-farm.example.org/en/",
        "a.b.spam-farm.example.org",
        "/en/",
        None,
        "block",
    ),
    (
        "http://me@free-bets.example.com.:8080",
        "me@free-bets.example.com.:8080",
        "",
        None,
        "block",
    ),
    (
        "http://no-free-bets.example.com/",
        "no-free-bets.example.com",
        "/",
        None,
        "allow",
    ),
    (
        "http://" + "a." * 100_000 + "net/" + "p" * 100_000,
        "a." * 100_000 + "net",
        "/" + "p" * 100_000,
        "net/",
        "block",
    ),
]


def test_verdicts_match_expected_values_and_reference_sql(spark, tmp_path):
    cases = [
        *enumerate(URL_TEST_CASES),
        (4, URL_TEST_CASES[4]),
        (None, URL_TEST_CASES[4]),
    ]
    data_dir = write_corpus(
        tmp_path, pages=[(page_id, case[0]) for page_id, case in cases]
    )
    result = tuples(url_verdicts(spark, data_dir))
    assert sort_rows(row[:5] for row in result) == sort_rows(
        (page_id, *case[1:]) for page_id, case in cases
    )
    assert sort_rows(result) == sort_rows(
        run_duckdb_query(data_dir, load_reference_sql("url_verdicts"))
    )


def test_sample_pages_are_classified_without_joins_shuffles_or_python_udfs(
    spark, data_root
):
    verdicts = url_verdicts(spark, str(data_root / "sf0.1"))
    expected = run_duckdb_query(data_root / "sf0.1", load_reference_sql("url_verdicts"))
    assert any(
        rule is None and verdict == "block" for _, _, _, rule, verdict, _ in expected
    )
    assert sort_rows(tuples(verdicts)) == sort_rows(expected)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(verdicts))


@pytest.mark.parametrize("max_bits", [1 << 26, 0], ids=["cascade", "list too long"])
def test_blocklist_entries_match_domains_or_exact_urls(spark, monkeypatch, max_bits):
    monkeypatch.setattr(bloom_cascade, "MAX_LEVEL_BITS", max_bits)
    entries = [" Bad.Test ", "bad.test", "ok.test/Page", "x.y.z.deep.test", "", None]
    blocked = [
        "http://bad.test",
        "http://www.bad.test/a",
        "http://ok.test/Page?q",
        "http://w.x.y.z.deep.test/",
    ]
    allowed = [
        None,
        "http://ok.test/page",
        "http://ok.test/Page/2",
        "http://a.ok.test/Page",
        "http://z.deep.test/",
    ]
    blocked += [blocked[0], "http://ab.tie/c"]
    pages = table(
        spark, "pages", [(0, url) for url in blocked] + [(1, url) for url in allowed]
    )
    rules = [Rule("allow", "ab.tie", "/"), Rule("block", "AB.tie", "/")]
    verdicts = classify_urls(
        pages,
        spark.createDataFrame([(entry,) for entry in entries], "entry string"),
        rules,
    )
    assert (
        sorted(tuples(verdicts, "page_id", "verdict"))
        == [(0, "block")] * 6 + [(1, "allow")] * 5
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    keys = spark.range(60_000).select("id", concat(lit("key-"), "id").alias("key"))
    cascade = build_cascade(keys.filter("id % 7 = 0"), keys.filter("id < 50000"))
    error_counts = keys.filter("id < 50000").select(
        count_if(cascade.levels[0].passes(col("key")) != (col("id") % 7 == 0)),
        count_if(cascade.contains(col("key")) != (col("id") % 7 == 0)),
    )
    first_level_errors, cascade_errors = error_counts.first()
    assert len(cascade.levels) >= 3 and first_level_errors > 100 and cascade_errors == 0


def test_empty_blocklist_file_blocks_nothing(spark, tmp_path):
    (tmp_path / "list.txt").write_text("")
    data_dir = write_corpus(tmp_path, pages=[(1, "http://spam-farm.example.org/")])
    assert tuples(
        url_verdicts(spark, data_dir, str(tmp_path / "list.txt")), "verdict"
    ) == [("allow",)]
