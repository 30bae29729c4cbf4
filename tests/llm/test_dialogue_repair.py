"""Test conversation repair against a reference search over single edits. All turns are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import dialogue_edits, dialogue_repair, jobs
from halfstar.llm.dialogue_edits import cheapest_edits
from halfstar.llm.dialogue_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from halfstar.sources.scratch import create_literal_table
from tests.llm import plain_repair
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.llm.support import count_rows, fail_first_task_attempt, stored
from tests.support import disable_broadcast_joins, disable_partition_coalescing

TURN_SYMBOLS = "suaoSUAO-"
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (1, None, "user", "No number."),
    (1, 5, "assistant", "Fine!\t\r\n"),
    (1, 5, "assistant", "Fine!\t\r\n"),
    (1, 5, "assistant", "A tie?"),
    (1, 9, "user", " \x0b\x0c"),
    (2, 0, "system", "Alone."),
    (3, -(2**40), "User", "Upper case."),
    (3, 2**40, "admin", "Counts by its first letter."),
    (4, 0, "user", generate_text("long", 60_000)),
    (4, 1, "", "No role. " + " " * 50_000),
    (4, 2, "😀", " "),
    (4, 3, "assistant", "日本語。"),
    (4, 4, "user", "A line break of another script. "),
    (5, None, "user", "Same."),
    (5, None, "assistant", "Same."),
    (None, 0, "user", "Whose?"),
    (None, 1, "user", "Whose?"),
]


def conversations(spark, rows):
    return with_conflicting_columns(
        create_literal_table(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def make_turns_from_symbols(symbols: str) -> list[tuple[str, str]]:
    return [
        (symbol.lower(), "" if symbol == "-" else f"{index}{'.' * symbol.islower()}")
        for index, symbol in enumerate(symbols)
    ]


def make_malformed_conversation(conv_id: int | None, n_turns: int) -> list[tuple]:
    rng, rows = random.Random(n_turns), []
    for turn in range(n_turns):
        role = (
            ("user", "assistant")[turn % 2]
            if rng.random() < 0.6
            else rng.choice(["user", "system", None])
        )
        text = rng.choice(
            [
                f"{turn}.",
                f"{turn}.",
                f"{turn}",
                f"{rng.randrange(n_turns)}.",
                "Again.",
                None,
            ]
        )
        rows += [
            (conv_id, rng.choice([turn] * 9 + [turn // 2, None]), role, text)
        ] * rng.choice([0, 1, 1, 1, 2])
    return rows


def test_cost_and_audit_match_reference_for_all_short_conversations():
    for symbols in (
        "".join(chars)
        for length in range(5)
        for chars in product(TURN_SYMBOLS, repeat=length)
    ):
        assert (
            cheapest_edits(symbols)[1::-1]
            == plain_repair.find_min_cost_repair(make_turns_from_symbols(symbols))[:2]
        ), symbols


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(TURN_SYMBOLS), st.integers(1, 21)), max_size=6)
)
def test_run_edits_match_turn_by_turn_reference(runs):
    symbols = "".join(symbol * length for symbol, length in runs)
    assert (
        cheapest_edits(symbols)[1::-1]
        == plain_repair.find_min_cost_repair(make_turns_from_symbols(symbols))[:2]
    )


def test_long_run_is_repaired_in_logarithmic_steps():
    dialogue_edits._trace_run_edits.cache_clear()
    assert cheapest_edits("u" * 100_000)[:2] == ("KR" * 50_000, 100_000)
    assert dialogue_edits._trace_run_edits.cache_info().misses < 100


def test_repairs_edge_case_conversations_with_task_retries(spark):
    expected_ids_df = create_literal_table(
        spark, [(1,), (77,), (77,), (None,)], "conv_id bigint"
    )
    repairs_df = repair_conversations(
        fail_first_task_attempt(conversations(spark, EDGE_CASE_ROWS).drop("a.b"))
    )
    assert count_rows(repair_report(repairs_df, expected_ids_df)) == Counter(
        plain_repair.build_repair_report(EDGE_CASE_ROWS, [77])
    )


def test_repairs_long_conversations_in_bounded_segments(spark, monkeypatch):
    monkeypatch.setattr(dialogue_repair, "PART_TURNS", 8)
    rows = [
        row
        for length in (3, 8, 9, 17, 40, 400)
        for row in make_malformed_conversation(100 + length, length)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *make_malformed_conversation(None, 50),
        *[(6, 1, "user", "A crowd.")] * 200,
    ]
    rows += [(7, turn, "system", f"{turn}.") for turn in range(41)]
    with disable_broadcast_joins(spark), disable_partition_coalescing(spark):
        repairs_df = repair_conversations(conversations(spark, rows))
        assert count_rows(repair_report(repairs_df)) == Counter(
            plain_repair.build_repair_report(rows)
        )
        assert repairs_df.selectExpr("max(size(given))").first()[0] == 8


def test_repair_preserves_turn_numbers(spark):
    rows = [
        (1, 3, "assistant", "Hello."),
        (1, 4, "user", "Hi."),
        (1, 5, "user", ""),
        (1, 6, "tool", "Done."),
    ]
    turns_df = repaired_turns(repair_conversations(conversations(spark, rows))).orderBy(
        "part", "place"
    )
    assert turns_df.select("turn", "role", "text").collect() == [
        (None, "user", ""),
        (3, "assistant", "Hello."),
        (4, "user", "Hi."),
        (6, "assistant", "Done."),
    ]


@pytest.mark.parametrize("result", [repaired_turns, repair_report])
def test_empty_input_returns_empty_result(spark, result):
    assert result(repair_conversations(conversations(spark, []))).isEmpty()


def test_job_matches_reference(spark, medium_dir):
    rows = stored(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    expected = [
        (conv_id, *turn)
        for conv_id, conv_rows in sorted(
            plain_repair.group_by_conversation(rows).items()
        )
        for turn in plain_repair.find_min_cost_repair([turn[1:] for turn in conv_rows])[
            2
        ]
    ]
    turns_df = jobs.repaired_conversations(spark, medium_dir).orderBy(
        "conv_id", "part", "place"
    )
    assert turns_df.select("conv_id", "role", "text").collect() == expected
