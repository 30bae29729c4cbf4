"""Tests for trigram queries and secret scanning. All credentials here are fake."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs
from halfstar.llm.secret_scan import (
    ASSIGNMENT_PATTERN,
    FORMAT_RULES,
    Rule,
    TrigramIndex,
    find_secrets,
)
from halfstar.llm.tables import NULL_ID_SENTINEL
from halfstar.llm.trigram_queries import MATCH_ALL, AllOf, Query, build_trigram_query
from tests.llm.made_up import documents, odd_rows, generate_text
from tests.llm.support import count_rows, uses_python_workers, stored
from tests.support import collect_sorted_rows, disable_broadcast_joins

REFERENCE_RULES = [
    Rule("assign", ASSIGNMENT_PATTERN, group=2, min_length=12),
    Rule("access", "AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", "[0-9a-f]+", min_length=16),
]
SECRETS = [
    "😀é PassWord = 'abcdefghijkl' then api_key:0123456789abcdef0 and APIKEY=short",
    "token: secret : ABCDEFGHIJKLMNOP",
    'token=secret=ABCDEFG tokEN"  ="a+b/c_d.e=f-g"',
    "ſecret=ABCDEFGHIJKLMNOP toKen=ABCDEFGHIJKLMNOP İİİ passwd=ABCDEFGHIJKLMNOP",
    "AKIA" + "X" * 13 + " AKIAAKIA" + "7" * 10 + " akia" + "X" * 20,
    "0123456789abcde 0123456789abcdef0123456789ABCDEF",
    "ghp_"
    + "x" * 36
    + " xoxb-0000000000 -----BEGIN TEST PRIVATE KEY----- eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    generate_text(1, 50_000) + " secret=" + "z" * 12,
    ("f" * 16 + " ") * 3000,
]
ROWS = [
    *odd_rows(),
    *enumerate(SECRETS, start=-3),
    (None, SECRETS[0]),
    (-3, SECRETS[0]),
    (-3, SECRETS[5]),
]


def spans(text: str | None, rules) -> list[tuple]:
    matches = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def holds(query: Query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


PATTERNS = st.recursive(
    st.sampled_from(
        ["abc", "Bca", "a", "cb", "[ab]", "[^a]", ".", r"\d", "é", "[a-c]"]
    ),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "+?"])
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert holds(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB1é")),
    )


def test_queries_require_trigrams_or_fall_back_to_match_all():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    matches = [
        holds(build_trigram_query(ASSIGNMENT_PATTERN), text)
        for text in ("ApiKey", "api_key", "api key", "passw")
    ]
    assert matches == [True, True, False, False]
    for pattern in (
        "[0-9a-f]{16,}",
        "abc|d",
        r"abc\p{L}",
        "[a-z&&[^b]]abc",
        "(?iu)secret",
        "(abc)?",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


def test_indexed_scan_matches_full_scan_on_edge_case_documents(spark):
    with disable_broadcast_joins(spark):
        actual = find_secrets(documents(spark, ROWS))
        rules = [*REFERENCE_RULES, *FORMAT_RULES]
        assert count_rows(actual) == Counter(
            (doc_id, *span) for doc_id, text in set(ROWS) for span in spans(text, rules)
        )
    assert not uses_python_workers(actual)
    assert find_secrets(documents(spark, [])).isEmpty()


def test_full_index_supports_new_rules_and_prunes_candidates(spark):
    docs = documents(
        spark,
        [(1, "my PIN-1234"), (-70, "spin in-"), (200, "pin 1234"), (None, "pin-9")],
    )
    index = TrigramIndex.build(docs)
    rule = Rule("pin", r"(?i)pin-\d+")
    candidates = index.candidates({0: build_trigram_query(rule.pattern)})
    assert [id_key for id_key, _ in collect_sorted_rows(candidates)] == [
        -70,
        1,
        NULL_ID_SENTINEL,
    ]
    assert count_rows(find_secrets(docs, [rule], index)) == {
        (1, "pin", 3, 11): 1,
        (None, "pin", 0, 5): 1,
    }


@pytest.mark.parametrize("sample", [True, False])
def test_job_reports_match_counts_and_formatted_spans(
    spark, tmp_path, medium_dir, sample
):
    def format_spans(matches: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in matches)

    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        reference_spans = spans(text, REFERENCE_RULES)
        counts = (
            sum(span[0] == rule.kind for span in reference_spans)
            for rule in REFERENCE_RULES
        )
        digest = hashlib.sha256(format_spans(reference_spans).encode()).hexdigest()
        return (
            doc_id,
            *counts,
            digest,
            format_spans(spans(text, [*REFERENCE_RULES, *FORMAT_RULES])),
        )

    documents(spark, enumerate([None, *SECRETS])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    data_dir = medium_dir if sample else str(tmp_path)
    expected = sorted(
        build_expected_row(*row)
        for row in stored(data_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(jobs.secret_report(spark, data_dir)) == expected
