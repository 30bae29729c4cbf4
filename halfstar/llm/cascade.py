"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017), built entirely from Spark expressions.

The first level holds the member keys. The second holds the first level's false positives from the key universe,
the third holds the members that pass the second, and so on until a level has no false positives. The first level
to reject a key determines the result: an odd level means non-member, an even level means member.

Levels are checkpointed and passed to tasks as a scalar subquery, so query plan size is independent of the number
of members.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm.bloom import folded
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.sources.scratch import checkpoint

# Every task holds all levels, so each is capped at 16 MB. An overfull level just has more false positives, which
# later levels correct.
MAX_LEVEL_WORDS = 2**21
# Above this count, capped levels saturate and reject almost no keys.
MAX_KEYS = 16 * MAX_LEVEL_WORDS
MAX_ERROR_RATE = 1 / 64


def _bit_position(key: Column, depth: Column, probe: Column, n_words: Column) -> Column:
    return pmod(xxhash64(depth, probe, key), 64 * n_words)


def _build_level(
    keys: DataFrame, n_keys: int, n_negatives: int, depth: int
) -> DataFrame:
    """Build a single-row ``level``, sized for fewer false positives than keys so that successive levels shrink."""
    error_rate = min(MAX_ERROR_RATE, max(n_keys, 1) / max(n_negatives, 1))
    n_words = min(
        MAX_LEVEL_WORDS, 1 + int(-n_keys * math.log(error_rate) / math.log(2) ** 2 / 64)
    )
    n_probes = max(
        1,
        round(min(-math.log2(error_rate), math.log(2) * 64 * n_words / max(n_keys, 1))),
    )
    probes = sequence(lit(1), lit(n_probes))
    key_probes = keys.select("key", explode(probes).alias("probe"))
    positions = key_probes.select(
        _bit_position(col("key"), lit(depth), col("probe"), lit(n_words)).alias("place")
    )
    by_word = positions.groupBy(expr("place div 64").alias("word"))
    words = folded(
        by_word.agg(expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")), n_words
    )
    level = struct(lit(depth).alias("depth"), probes.alias("probes"), "words")
    return checkpoint(words.select(level.alias("level")))


def _might_contain(level: Column, key: Column) -> Column:
    def is_bit_set(probe: Column) -> Column:
        position = _bit_position(key, level["depth"], probe, size(level["words"]))
        return (
            getbit(
                level["words"][shiftright(position, 6).cast("int")],
                (position % 64).cast("int"),
            )
            == 1
        )

    return forall(level["probes"], is_bit_set)


def _filter_by_level(keys: DataFrame, level: DataFrame) -> DataFrame:
    return (
        keys.withColumn("level", level.scalar())
        .where(_might_contain(col("level"), col("key")))
        .drop("level")
    )


def contains(levels: Column, key: Column) -> Column:
    """Test a key for membership in a cascade's ``levels``. The result may be wrong for keys outside its universe."""
    return aggregate(
        levels, lit(False), lambda acc, level: ~acc & _might_contain(level, key)
    )


@dataclass(frozen=True)
class FilterCascade:
    """An exact membership filter over a fixed key universe. Its size scales with the members, not the universe.

    Subqueries are not allowed inside higher-order functions, so select ``levels`` as a separate column and pass it
    to ``contains`` once, in the next step. Spark then collapses the two steps and does not copy the levels per row.
    """

    levels: Column
    n_levels: int

    @classmethod
    def build(
        cls, members: Measured, universe: DataFrame, n_universe: int
    ) -> "FilterCascade":
        """Build from each table's ``key`` column. ``universe`` may have duplicates; ``n_universe`` only sizes levels."""
        if members.n_rows > MAX_KEYS:
            raise ValueError(
                f"a cascade holds at most {MAX_KEYS} keys, not {members.n_rows}"
            )
        levels = [_build_level(members.rows, members.n_rows, n_universe, 0)]
        candidates = _filter_by_level(universe, levels[0]).selectExpr(
            "key", "false AS listed"
        )
        by_key = candidates.union(members.rows.selectExpr("key", "true")).groupBy("key")
        # "held" flags the keys stored in the latest level; the rest are its false positives.
        unresolved = checkpoint_and_measure(
            by_key.agg(F.max("listed").alias("held")), n_held=count_if("held")
        )
        while n_false_positives := unresolved.n_rows - unresolved.totals["n_held"]:
            level = _build_level(
                unresolved.rows.where("NOT held"),
                n_false_positives,
                unresolved.totals["n_held"],
                len(levels),
            )
            levels.append(level)
            remaining = _filter_by_level(unresolved.rows, level)
            unresolved = checkpoint_and_measure(
                remaining.selectExpr("key", "NOT held AS held"), n_held=count_if("held")
            )
        deepest_first = reduce(DataFrame.union, levels).select(
            sort_array(collect_list("level"), asc=False)
        )
        return cls(checkpoint(deepest_first).scalar(), len(levels))
