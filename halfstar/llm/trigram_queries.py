"""Compile a regular expression into a query for the trigrams that a matching text must contain (Cox, 2012).

Trigrams are lowercase ASCII. A query may have false positives but never false negatives: unsupported
syntax adds no constraint.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_EXPANSIONS = 32
# Spark uses Java regular expressions. Python parses these constructs differently: nested character classes and
# their intersections, vertical whitespace, octal escapes, Unicode case folding and free-spacing mode.
INCOMPATIBLE_SYNTAX_PATTERN = re.compile(
    r"\[(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-zA-Z]*[uUx]"
)


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of subqueries."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of subqueries."""

    parts: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _all_of(parts: Iterable[Query]) -> Query:
    required = frozenset(parts) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > MAX_EXPANSIONS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_expansions(alternatives: list[set[str] | None]) -> set[str] | None:
    return (
        None
        if None in alternatives
        else _concat_expansions({""}, set().union(*alternatives))
    )


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        expansions = _concat_expansions(expansions, _expand_node(node))
    return expansions


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings that a node matches, or None if they cannot be enumerated as a small ASCII set."""
    match node:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.IN, members:
            return _union_expansions([_expand_node(member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _union_expansions([_expand_sequence(branch) for branch in branches])
        case syntax.SUBPATTERN, (*_, body):
            return _expand_sequence(body)
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT), (min_count, max_count, body) if (
            max_count <= 3
        ):
            return _union_expansions(
                [
                    _expand_sequence([*body] * count)
                    for count in range(min_count, max_count + 1)
                ]
            )
        case syntax.AT, _:
            return {""}
    return None


def _inner_query(node: tuple) -> Query:
    """Build the query for a node that cannot be expanded."""
    match node:
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_sequence_query, branches))
        case syntax.SUBPATTERN, (*_, body):
            return _sequence_query(body)
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT), (
            min_count,
            _,
            body,
        ) if min_count:
            return _sequence_query(body)
    return MATCH_ALL


def _run_query(spellings: set[str]) -> Query:
    """Require all trigrams of at least one expansion. An expansion that contains another is redundant."""
    minimal = [
        text
        for text in spellings
        if not any(other in text for other in spellings - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
    )


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Split a sequence into runs with few expansions, and AND the queries of the runs and the nodes between them."""
    runs, inner_queries = [{""}], []
    for node in nodes:
        expansions = _expand_node(node)
        if extended_run := _concat_expansions(runs[-1], expansions):
            runs[-1] = extended_run
        else:
            runs.append(expansions or {""})
            inner_queries.append(MATCH_ALL if expansions else _inner_query(node))
    return _all_of([*map(_run_query, runs), *inner_queries])


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if INCOMPATIBLE_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> frozenset[str]:
    """Return all trigrams referenced by a query."""
    return (
        frozenset([query])
        if isinstance(query, str)
        else frozenset().union(*map(trigrams_of, query.parts))
    )
