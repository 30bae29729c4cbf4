"""Tests for the Bloom filter cascade and URL rule matching."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import col, expr

from halfstar.llm import cascade, jobs, jobs_sql
from halfstar.llm.url_filter import classify_urls, create_rule_table
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.sources.scratch import create_literal_table
from tests.llm.made_up import with_conflicting_columns
from tests.llm.support import count_rows, uses_python_workers, run_duckdb_query
from tests.support import assert_same_rows, get_physical_plan

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "HTTPS://WWW.Example.ORG/es/1",
    "http://example.org/ES/",
    "http://example.org/en/1",
    "http://example.org/en/2?to=http://a.com/de/",
    "http://example.org?x=/es/",
    "http://example.org#/es/",
    "http://notexample.org/es/",
    "http://example.org.evil.net/es/",
    "http://example.org:80/es/",
    "http://Ä.com/de/\nx",
    "http://.com/fr/",
    "a\nb://x.com/de",
    "http://" + "a." * 50_000 + "com/de/" + "x" * 100_000,
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "page_id bigint, url string")
    )


def judged(page_id: int | None, url: str | None, rules) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = (
        host.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        slash + path,
    )
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


def test_classifies_edge_case_urls_without_joins_or_python_workers(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[6]),
        (6, EDGE_CASE_URLS[6]),
    ]
    verdicts = classify_urls(
        pages(spark, rows), create_rule_table(spark, jobs.URL_RULES)
    )
    assert count_rows(verdicts) == Counter(judged(*row, jobs.URL_RULES) for row in rows)
    assert "Join" not in get_physical_plan(verdicts) and not uses_python_workers(
        verdicts
    )


def test_large_rule_set_with_conflicts_matches_reference(spark):
    rng = random.Random(1)

    def random_host(min_labels: int) -> str:
        return ".".join(rng.choices("abcdef", k=rng.randint(min_labels, 4)))

    def random_path() -> str:
        return "".join(rng.choices(["/a", "/b", "/cd"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(2), random_path())
        for _ in range(600)
    ]
    rows = [
        (page_id, f"http://{random_host(1)}{random_path()}") for page_id in range(3000)
    ]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", ""),
        ("block", "a", ".a"),
    ]
    verdicts = classify_urls(
        pages(spark, rows), create_rule_table(spark, rules + invalid_rules)
    )
    assert count_rows(verdicts) == Counter(judged(*row, rules) for row in rows)


def test_later_levels_correct_false_positives_from_saturated_levels(spark, monkeypatch):
    monkeypatch.setattr(cascade, "MAX_LEVEL_WORDS", 64)
    universe = spark.range(6000).selectExpr("id", "string(id) AS key")
    filter_cascade = cascade.FilterCascade.build(
        checkpoint_and_measure(universe.where("id % 7 = 0")),
        universe.union(universe),
        6000,
    )
    assert filter_cascade.n_levels > 2
    is_member = cascade.contains(col("levels"), col("key"))
    assert (
        universe.withColumn("levels", filter_cascade.levels)
        .where(is_member != expr("id % 7 = 0"))
        .isEmpty()
    )


def test_large_cascade_is_not_embedded_in_plan_or_rows(spark):
    verdict_expr = "if(id % 2 = 0, 'block', 'allow') AS verdict"
    rules = spark.range(0, 600_000, 3).selectExpr(
        verdict_expr, "concat('site', id, '.net') AS host", "'/' AS path"
    )
    urls = spark.range(60_000).selectExpr(
        "id AS page_id", "concat('http://www.site', id, '.net/a') AS url"
    )
    verdicts = classify_urls(urls, rules, unlisted="review")
    expected = (
        "CASE page_id % 6 WHEN 0 THEN 'block' WHEN 3 THEN 'allow' ELSE 'review' END"
    )
    assert verdicts.where(f"verdict = {expected}").count() == 60_000
    for result in (
        verdicts,
        verdicts.where("verdict = 'allow'"),
        verdicts.groupBy("verdict").count(),
    ):
        plan = get_physical_plan(result)
        assert len(plan) < 50_000
        assert not re.search(r"\b(rules|blocking)#", plan)


def test_handles_empty_pages_and_empty_rules(spark):
    assert classify_urls(
        pages(spark, []), create_rule_table(spark, jobs.URL_RULES)
    ).isEmpty()
    verdicts = classify_urls(
        pages(spark, [(1, "http://a.org/b")]),
        create_rule_table(spark, []),
        unlisted="block",
    )
    assert count_rows(verdicts) == {(1, "a.org", "/b", None, "block"): 1}


def test_job_matches_reference_sql_without_shuffling_pages(spark, medium_dir):
    verdicts = jobs.url_verdicts(spark, medium_dir)
    assert_same_rows(verdicts, run_duckdb_query(jobs_sql.URL_VERDICTS, medium_dir))
    assert "Exchange" not in get_physical_plan(verdicts)
