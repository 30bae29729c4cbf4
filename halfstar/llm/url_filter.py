"""Allow or block pages by URL, without joining or shuffling the pages.

Each URL has a few candidate keys: a suffix of its host followed by a prefix of its path. A Bloom filter cascade
is built over the universe of all candidate keys, so it identifies the keys that are rules with no false positives.
A second cascade, whose universe is the rules, identifies the block rules.
"""

import json
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from halfstar.llm.cascade import FilterCascade, contains
from halfstar.operators.measured import checkpoint_and_measure

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rule_col = explode(
        from_json(lit(json.dumps(list(rules))), "array<array<string>>")
    ).alias("rule")
    return (
        spark.range(0, 1, 1, 1)
        .select(rule_col)
        .selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")
    )


def _candidate_join_keys(rules: DataFrame) -> Column:
    """Build candidate keys from ``host`` and ``path``, one per distinct (label count, path length) in the rules."""
    shapes = rules.select("n_labels", "path_length").distinct().collect()
    return array_distinct(
        transform(
            from_json(lit(json.dumps(shapes)), "array<array<int>>"),
            lambda shape: concat(
                call_function("substring_index", col("host"), lit("."), -shape[0]),
                left("path", shape[1]),
            ),
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, unlisted: str = "allow"
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has the columns ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule wins; ties go to block
    rules, then to the lexicographically last. If no rule matches, the verdict is ``unlisted``.
    A rule with a null path matches every path. Rules without a host or verdict, or whose path does not start with
    a slash, are ignored.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. A URL that is
    null or has no ``://`` has an empty host and path and matches no rule. Each row is classified independently,
    regardless of URL length, duplicates or null ids. Other columns are ignored, and empty input returns an
    empty result.
    """
    normalized_rules = rules.select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        expr("ifnull(path, '') AS path"),
    )
    valid_rules = normalized_rules.where(
        "verdict IN ('allow', 'block') AND host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    distinct_rules = valid_rules.groupBy(
        concat("host", "path").alias("key"),
        size(split("host", r"\.")).alias("n_labels"),
        length("path").alias("path_length"),
    ).agg(F.max(col("verdict") == "block").alias("blocks"))
    rule_set = checkpoint_and_measure(distinct_rules, n_blocking=count_if("blocks"))

    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    # The generator keeps this projection separate, so the cascade levels collapse into the one that probes them.
    urls = pages.select(
        "page_id",
        inline(array(struct(_lower_ascii(host).alias("host"), path.alias("path")))),
    )
    keys = _candidate_join_keys(rule_set.rows)
    rule_filter = FilterCascade.build(
        rule_set, urls.select(explode(keys).alias("key")), pages.count()
    )
    block_filter = FilterCascade.build(
        rule_set.where(col("blocks"), rule_set.totals["n_blocking"]),
        rule_set.rows,
        rule_set.n_rows,
    )

    matching_rules = transform(
        F.filter(keys, lambda key: contains(col("rules"), key)),
        lambda key: struct(
            length(key),
            contains(col("blocking"), key).alias("blocks"),
            key.alias("rule"),
        ),
    )
    verdict = (
        when(col("best.blocks"), "block")
        .when(~col("best.blocks"), "allow")
        .otherwise(unlisted)
    )
    with_levels = urls.withColumns(
        {"rules": rule_filter.levels, "blocking": block_filter.levels}
    )
    with_best_match = with_levels.select(
        *urls.columns, array_max(matching_rules).alias("best")
    )
    return with_best_match.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )
