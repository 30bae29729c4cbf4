"""Scan text for credentials with an inverted trigram index, using only native Spark expressions.

Each rule's regex is compiled to a Boolean trigram query. Intersections and unions of the posting lists
identify candidate documents, and only those are scanned. A rule with no required trigram falls back to
a full scan.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    contains,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from halfstar.llm.bloom import prevent_inlining, join_documents
from halfstar.llm.tables import ROW_KEYS, as_doc_id, row_keys, text_or_empty
from halfstar.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)
from halfstar.operators.measured import checkpoint_and_measure

TRIGRAM_PATTERN = r"(?=([\x00-\x7F]{3}))"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, using the leftmost non-overlapping matches of ``pattern``.

    ``pattern`` is a Java regex that must not match the empty string. A match whose capture ``group`` is shorter
    than ``min_length`` is dropped, and its text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, group=2, min_length=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Documented formats for PEM private keys, GitHub and Slack tokens, and JSON Web Tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


@dataclass(frozen=True)
class TrigramIndex:
    """An inverted index whose ``postings`` has a ``trigram, block, members`` row per trigram and block of ids.

    ``members`` is a bitmap of which of the block's 64 consecutive ids contain the trigram, so even the most
    frequent trigram causes no skew. ``trigrams`` is the set of indexed trigrams, or None if all were indexed.
    """

    postings: DataFrame
    trigrams: frozenset[str] | None = None

    @classmethod
    def build(
        cls, docs: DataFrame, trigrams: Iterable[str] | None = None
    ) -> "TrigramIndex":
        """Index the given trigrams for a specific rule set, or all trigrams for reuse with future rules."""
        lowercased = docs.select(
            row_keys()[0], prevent_inlining(lower(text_or_empty())).alias("lowered")
        )
        if trigrams is None:
            doc_trigrams = array_distinct(
                regexp_extract_all("lowered", lit(TRIGRAM_PATTERN))
            )
        else:
            trigrams = frozenset(trigrams)
            doc_trigrams = F.filter(
                lit(sorted(trigrams)).cast("array<string>"),
                lambda x: contains("lowered", x),
            )
        entries = lowercased.select("id_key", explode(doc_trigrams).alias("trigram"))
        blocks = entries.groupBy("trigram", shiftright("id_key", 6).alias("block"))
        return cls(
            blocks.agg(expr("bit_or(shiftleft(1L, int(id_key & 63))) AS members")),
            trigrams,
        )

    def answers(self, query: Query) -> bool:
        """Return whether the index can prune documents for ``query``."""
        return query != MATCH_ALL and (
            self.trigrams is None or trigrams_of(query) <= self.trigrams
        )

    def candidates(self, queries: dict[int, Query]) -> DataFrame:
        """Return ``id_key, fulfilled`` for documents matching any query; ``fulfilled`` lists the matching query ids."""

        def build_bitmap(query: Query) -> Column:
            if isinstance(query, str):
                return coalesce(try_element_at("lists", lit(query)), lit(0))
            combine = (
                Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
            )
            return reduce(combine, map(build_bitmap, query.parts))

        query_trigrams = sorted(frozenset().union(*map(trigrams_of, queries.values())))
        postings = self.postings.where(col("trigram").isin(query_trigrams))
        blocks = postings.groupBy("block").agg(
            expr("map_from_entries(collect_list((trigram, members))) AS lists")
        )
        bitmaps = [
            struct(lit(query_id).alias("query"), build_bitmap(query).alias("bits"))
            for query_id, query in queries.items()
        ]
        block_hits = blocks.select("block", inline(array(*bitmaps))).where("bits != 0")
        doc_hits = block_hits.selectExpr(
            "*", "explode(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1)) AS bit"
        )
        by_document = doc_hits.groupBy("block", "bit").agg(
            collect_list("query").alias("fulfilled")
        )
        return by_document.selectExpr(
            "shiftleft(block, 6) | bit AS id_key", "fulfilled"
        )


def _find_matches(texts: DataFrame, rules: dict[int, Rule]) -> DataFrame:
    """Apply the rules in each row's ``fulfilled`` and return the length of every match and its preceding gap."""

    def extract_matches(rule: Rule) -> Column:
        matches, captures = (
            regexp_extract_all("text", lit(rule.pattern), group)
            for group in (0, rule.group)
        )
        array_cols = (
            split("text", rule.pattern).alias("gap"),
            matches.alias("matched"),
            captures.alias("checked"),
        )
        match_info = transform(
            arrays_zip(*array_cols),
            lambda segment, position: struct(
                position.alias("place"),
                length(segment["gap"]).alias("gap"),
                length(segment["matched"]).alias("length"),
                (length(segment["checked"]) >= rule.min_length).alias("passes"),
            ),
        )
        return when(col("text").rlike(rule.pattern), match_info)

    rule_matches = coalesce(
        *(
            when(col("rule") == rule_id, extract_matches(rule))
            for rule_id, rule in rules.items()
        )
    )
    return texts.withColumn("rule", explode("fulfilled")).select(
        *ROW_KEYS, "rule", inline(rule_matches)
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Return one ``doc_id, kind, start, end`` row per secret, with zero-based, end-exclusive code point offsets.

    ``index`` is a prebuilt index of the same documents; if omitted, one is built from the rules' trigrams.
    Text of any length is scanned in full; null text, empty text and empty input produce no matches.
    Secrets of different kinds may overlap. Matches from duplicate rows are deduplicated, different texts
    sharing an id are reported separately, and null ids are preserved. Other columns are ignored.
    """
    if not rules:
        raise ValueError("there must be a rule to scan for")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    index = index or TrigramIndex.build(
        docs, frozenset().union(*map(trigrams_of, queries.values()))
    )
    indexed_rules = {
        rule_id: rules[rule_id]
        for rule_id, query in queries.items()
        if index.answers(query)
    }
    unindexed_rules = {
        rule_id: rules[rule_id] for rule_id in queries if rule_id not in indexed_rules
    }

    texts = docs.select("doc_id", *row_keys(), text_or_empty().alias("text"))
    scan_results = []
    if indexed_rules:
        candidates = checkpoint_and_measure(
            index.candidates({rule_id: queries[rule_id] for rule_id in indexed_rules})
        )
        scan_results.append(
            _find_matches(join_documents(texts, candidates, ["id_key"]), indexed_rules)
        )
    if unindexed_rules:
        scan_results.append(
            _find_matches(
                texts.withColumn("fulfilled", lit(list(unindexed_rules))),
                unindexed_rules,
            )
        )

    matches = (
        reduce(DataFrame.union, scan_results).where("length IS NOT NULL").distinct()
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy(*ROW_KEYS, "rule").orderBy("place")
    )
    kind = lit([rule.kind for rule in rules])[col("rule")]
    spans = matches.withColumn("end", end).where("passes")
    return spans.select(
        as_doc_id("id_key").alias("doc_id"),
        kind.alias("kind"),
        expr("end - length AS start"),
        "end",
    )
