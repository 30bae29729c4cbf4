"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Each turn is flagged with the first fault that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (the same
role and text appear earlier in the conversation) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and
duplicate turns are always deleted, and ``dialogue_edits`` finds the minimum-cost edits for the rest. Roles are
identified by their first letter.

No task holds more than ``PART_TURNS`` turns of a conversation. Longer conversations are split into parts, whose
min-plus matrices determine each part's start state and the cost of the parts that follow it.

Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role or text is treated as
empty, texts are never truncated, and repeated rows count as duplicates. Rows with a null ``conv_id`` form a single
conversation. Other columns are ignored, and empty input produces an empty result.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    left,
    lit,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    translate,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm import dialogue_edits as edits
from halfstar.llm.arrays import slice_batches
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.sources.scratch import spill

PART_TURNS = 256
ROWS_PER_BATCH = 256
ROLE_NAMES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {("s", "u"), ("u", "a"), ("a", "u")}
FAULTS = ("blank", "duplicate", "truncated")
PRINTED = r"[^\x20\x09-\x0D]"
FINISHED = r"[.!?][\x20\x09-\x0D]*+\z"
PART_KEYS = ["conv_id", "part"]
PLAN_SCHEMA = "audit string, cost bigint, places array<int>, roles array<string>"
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

RowTransform = Callable[[Iterator[dict]], Iterable[dict]]


def _validate_turns(turns: DataFrame) -> DataFrame:
    """Return one row per part with its sorted, fault-flagged turns (``given``) and their ``symbols``."""

    def with_fault(turn: Column, index: Column) -> Column:
        is_duplicate = turn["said_before"] | (
            array_position("said", col("said")[index]) <= index
        )
        fault = (
            when(~turn["text"].rlike(PRINTED), "blank")
            .when(is_duplicate, "duplicate")
            .when(~turn["text"].rlike(FINISHED), "truncated")
        )
        return turn.dropFields("said_before").withField("fault", fault)

    def to_symbol(turn: Column) -> Column:
        initial = when(
            turn["role"].rlike("^[sua]"), left(turn["role"], lit(1))
        ).otherwise("o")
        is_valid = turn["fault"].isNull()
        is_truncated = turn["fault"] == "truncated"
        return (
            when(is_valid, initial)
            .when(is_truncated, translate(initial, "suao", "SUAO"))
            .otherwise(edits.FORCED_DELETE)
        )

    return (
        turns.groupBy(PART_KEYS)
        .agg(
            sort_array(
                collect_list(struct("turn", "role", "text", "said_before"))
            ).alias("turns")
        )
        .withColumn("said", arrays_zip("turns.role", "turns.text"))
        .select(*PART_KEYS, F.transform("turns", with_fault).alias("given"))
        .withColumn("symbols", array_join(F.transform("given", to_symbol), ""))
    )


def _map_partitions(
    parts: DataFrame, transform: RowTransform, columns: str
) -> DataFrame:
    """Stream each partition's rows through ``transform``, which yields rows with ``conv_id`` and the DDL ``columns``."""
    schema = StructType.fromDDL(
        f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, {columns}"
    )
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            transform(
                row
                for batch in slice_batches(batches, ROWS_PER_BATCH)
                for row in batch.to_pylist()
            )
        )
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return parts.mapInArrow(transform_batches, schema)


def _map_conversations(
    parts: DataFrame, order: Column, transform: RowTransform, columns: str
) -> DataFrame:
    """Stream each conversation's parts through ``transform`` in order, without loading them all into memory."""

    def transform_groups(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            result
            for _, group in groupby(rows, itemgetter("conv_id"))
            for result in transform(group)
        )

    return _map_partitions(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", order),
        transform_groups,
        columns,
    )


def _split_long_conversations(turns: DataFrame) -> DataFrame:
    """Assign each turn of a long conversation a ``part``, and flag duplicates of earlier parts in ``said_before``."""
    sort_keys = "conv_id", "turn", "role", "text"
    # Use the input partition ID as a tiebreaker, so that even identical rows can span several range partitions.
    partitioned = turns.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    part = expr(f"monotonically_increasing_id() div {PART_TURNS} AS part")
    numbered = spill(
        partitioned.sortWithinPartitions(*sort_keys).select(
            *sort_keys, part, sha2("text", 256).alias("digest")
        )
    )
    dedup_keys = "conv_id", "role", "digest"
    part_ranges = numbered.groupBy(*dedup_keys).agg(
        *map(expr, ("min(part) AS first", "max(part) AS last", "count(*) AS n"))
    )
    duplicates = checkpoint_and_measure(part_ranges.where("first < last"))
    joined = attach(
        numbered,
        duplicates,
        HotKeys(duplicates.rows, *dedup_keys, counted_by="n"),
        "left",
        match_nulls=True,
    )
    return joined.selectExpr(
        *sort_keys, "part", "ifnull(part > first, false) AS said_before"
    )


def _compute_boundary_states(parts: DataFrame) -> DataFrame:
    """Compute each part's start ``state`` and the cost-to-go ``after`` it, which is null for the last part."""

    def with_matrix(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            row | {"matrix": edits.transition_matrix(row["symbols"])} for row in rows
        )

    def with_cost_to_go(rows_desc: Iterator[dict]) -> Iterator[dict]:
        cost_to_go = None
        for row in rows_desc:
            yield row | {"after": cost_to_go}
            cost_to_go = edits.propagate_costs_backward(
                row["matrix"], cost_to_go or edits.CLOSING_COSTS
            )

    def with_exit_states(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            cost_to_go = row["after"] and tuple(row["after"])
            yield row | {
                "exits": [
                    edits.cheapest_edits(row["symbols"], state, cost_to_go)[2]
                    for state in edits.STATES
                ]
            }

    def with_start_state(rows_asc: Iterator[dict]) -> Iterator[dict]:
        state = edits.START
        for row in rows_asc:
            yield row | {"state": state}
            state = row["exits"][state]

    cost_schema = "part bigint, after array<double>"
    symbols = parts.select(*PART_KEYS, "symbols")
    matrices = _map_partitions(
        symbols, with_matrix, "part bigint, matrix array<array<double>>"
    )
    costs = checkpoint_and_measure(
        _map_conversations(matrices, desc("part"), with_cost_to_go, cost_schema)
    )
    exit_states = _map_partitions(
        attach(symbols, costs, PART_KEYS, match_nulls=True),
        with_exit_states,
        f"{cost_schema}, exits array<int>",
    )
    return _map_conversations(
        exit_states, asc("part"), with_start_state, f"{cost_schema}, state int"
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    """Build a repair plan for each part in a UDF and apply it in Spark, so the texts are never sent to Python."""
    plan_type = pa.struct(to_arrow_schema(StructType.fromDDL(PLAN_SCHEMA)))

    def build_plan(symbols: str, state: int, cost_to_go: list[float] | None) -> tuple:
        audit, cost, _ = edits.cheapest_edits(
            symbols, state, cost_to_go and tuple(cost_to_go)
        )
        turns = [*edits.replay_edits(symbols, state, audit)]
        return (
            audit,
            cost,
            [source_index for source_index, _ in turns],
            [ROLE_NAMES.get(initial) for _, initial in turns],
        )

    @arrow_udf(PLAN_SCHEMA)
    def build_plans(
        symbols: pa.Array, states: pa.Array, costs_to_go: pa.Array
    ) -> pa.Array:
        return pa.array(
            [*map(build_plan, symbols.tolist(), states.tolist(), costs_to_go.tolist())],
            plan_type,
        )

    def build_turn(source_index: Column, role: Column) -> Column:
        original = get("given", source_index)
        fields = coalesce(role, original["role"]).alias("role"), coalesce(
            original["text"], lit("")
        ).alias("text")
        return struct(original["turn"].alias("turn"), *fields)

    planned = parts.withColumn("plan", build_plans("symbols", "state", "after"))
    repaired = zip_with("plan.places", "plan.roles", build_turn)
    return planned.select(
        *PART_KEYS, "given", "plan.audit", "plan.cost", repaired.alias("repaired")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair ``conv_id, turn, role, text`` rows and return ``conv_id, part, given, audit, cost, repaired``.

    A conversation consists of its parts in ascending order; most have only one. ``given`` holds the original turns
    with their faults, and ``repaired`` holds the edited turns. Inserted turns have a null ``turn`` and empty text.
    """
    turns = turns.selectExpr(
        "conv_id", "turn", "ifnull(role, '') AS role", "ifnull(text, '') AS text"
    )
    long_counts = checkpoint_and_measure(
        turns.groupBy("conv_id").count().where(col("count") > PART_TURNS)
    )
    hot_keys = HotKeys(long_counts.rows, "conv_id", counted_by="count")
    short_convs, long_convs = (
        attach(turns, long_counts, hot_keys, how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )

    parts = _validate_turns(
        short_convs.selectExpr("*", "0L AS part", "false AS said_before")
    )
    parts = parts.withColumns(
        {"state": lit(edits.START), "after": lit(None).cast("array<double>")}
    )
    if long_counts.n_rows:
        split_parts = spill(_validate_turns(_split_long_conversations(long_convs)))
        parts = parts.unionByName(
            attach(
                split_parts,
                checkpoint_and_measure(_compute_boundary_states(split_parts)),
                PART_KEYS,
                match_nulls=True,
            )
        )
    return _repair_parts(parts)


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return ``conv_id, part, place, turn, role, text`` per repaired turn. ``part`` and ``place`` define the order."""
    return repairs.select(
        *PART_KEYS, posexplode("repaired").alias("place", "it")
    ).select(*PART_KEYS, "place", "it.*")


def _summarize_conversation(parts: Iterator[dict]) -> Iterator[dict]:
    counts = Counter(dict.fromkeys(COUNTS, 0))
    audit = []
    digest = hashlib.sha256()
    turn_numbers, initials, separator = [], [], b""
    for part in parts:
        turn_numbers, initials = (
            turn_numbers[-1:] + part["numbers"],
            initials[-1:] + part["initials"],
        )
        counts["gaps"] += sum(
            max(current - previous - 1, 0)
            for previous, current in pairwise(turn_numbers)
        )
        counts["illegal"] += sum(
            role_pair not in LEGAL_NEIGHBOURS for role_pair in pairwise(initials)
        )
        counts["cost"] += part["cost"]
        counts.update(part["faults"])
        audit.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
    counts["gaps"] = min(counts["gaps"], 2**63 - 1)
    yield {
        "conv_id": part["conv_id"],
        **counts,
        "audit": "".join(audit),
        "repaired_sha256": digest.hexdigest(),
    }


def repair_report(repairs: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return ``gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` for each conversation.

    ``gaps`` counts missing numbers between turns, and ``illegal`` counts invalid role transitions between adjacent
    turns. The digest covers the repaired ``role:text`` lines. SHA-256 cannot be parallelised, so a conversation's
    parts are hashed sequentially. Any ``conv_id`` in ``expected`` that has no turns is reported as empty.
    """
    parts = repairs.selectExpr(
        *PART_KEYS,
        "audit",
        "cost",
        "array_compact(given.turn) AS numbers",
        "array_compact(given.fault) AS faults",
        "transform(given, it -> left(it.role, 1)) AS initials",
        "binary(array_join(transform(repaired, it -> concat(it.role, ':', it.text)), chr(10))) AS transcript",
    )
    columns = (
        "".join(f"{name} bigint, " for name in COUNTS)
        + "audit string, repaired_sha256 string"
    )
    report = _map_conversations(parts, asc("part"), _summarize_conversation, columns)
    if expected is None:
        return report
    expected_ids = expected.selectExpr("conv_id AS listed").distinct()
    joined = report.join(expected_ids, expr("conv_id <=> listed"), "full")
    defaults = dict.fromkeys(COUNTS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined.withColumn("conv_id", coalesce("conv_id", "listed"))
        .drop("listed")
        .fillna(defaults)
    )
