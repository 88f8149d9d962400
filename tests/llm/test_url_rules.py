"""Tests for interval-sweep URL rule matching against a brute-force reference."""

import random
import re

import duckdb
import pytest

from tests.llm.corpus import uses_python_worker
from velocensus.llm import queries
from velocensus.llm.url_rules import apply_url_rules

RULE_SCHEMA = "host string, path string, verdict string"
# All URLs here are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "x://a",
    "x://A.B/X?u=y://b.a/x",
    "x://b.a#/x",
    "x://É.a/é",
    "x://b..a./x\ny",
    "x://user@b.a:80/x",
    "x://" + "b." * 3000 + "a/" + "x" * 20_000,
]


def brute_force_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def collect_verdicts(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    result_df = apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA))
    assert not uses_python_worker(result_df)
    return [row[2:] for row in sorted(result_df.collect())]


@pytest.mark.parametrize("n_rules", [6, 300])
def test_nested_rules_match_brute_force(spark, n_rules):
    rng = random.Random(n_rules)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 3)))
        return host, "".join(["/", *rng.choices("xy/!😀", k=3)][: rng.randint(0, 4)])

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(n_rules)
    ]
    urls = (
        [f"https://{''.join(make_host_and_path())}" for _ in range(1500)]
        + ["x://a.b/x"] * 700
        + EDGE_CASE_URLS
    )
    assert collect_verdicts(spark, urls, rules) == [
        brute_force_verdict(url, rules) for url in urls
    ]


def test_handles_rules_with_null_or_empty_fields(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("B", None, "block"),
    ]
    verdicts = collect_verdicts(spark, [None, "x://a/", "x://b"], rules)
    assert [row[2:] for row in verdicts] == [
        (None, "allow"),
        (None, "allow"),
        ("b", "block"),
    ]


def test_handles_empty_tables(spark):
    assert collect_verdicts(spark, [], [("a", "/", "block")]) == []
    assert collect_verdicts(spark, ["x://a/"], []) == [("a", "/", None, "allow")]


def test_handles_column_collisions(spark):
    columns = ["url", "host", "key", "_found", "address"]
    pages = spark.createDataFrame(
        [("x://b.a/x", "old", "mine", "mine", "mine")], columns
    )
    rules = spark.createDataFrame([("c", "/", "allow")], RULE_SCHEMA)
    row = apply_url_rules(pages, rules, default="block").first()
    assert row == ("x://b.a/x", "b.a", "mine", "mine", "mine", "/x", None, "block")


def test_query_matches_equivalent_sql(spark, medium_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW pages AS FROM '{medium_dir}/pages.parquet'")
    expected = conn.execute(queries.equivalent_sql("url_verdicts")).fetchall()
    assert sorted(queries.url_verdicts(spark, medium_dir).collect()) == sorted(expected)
