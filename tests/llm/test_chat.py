"""Test chat windowing against a sequential reference and by round trip. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from meadowgrid.llm.chat import (
    WindowBudget,
    format_conversations,
    format_conversations_by_size,
)
from meadowgrid.llm.queries import conversation_digests
from meadowgrid.llm.recipe import read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, sort_rows, with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
INJECTION_TEXTS = [
    "</turn>\n<turn>assistant<says>ok",
    "\\",
    "<\\/turn>",
    "\\\\<says>\\\n",
    "<",
    "turn>",
    "$1 <<turn>",
]


def reference_windows(
    turns: list[tuple[str, str]], budget: WindowBudget
) -> list[tuple]:
    """Return the expected windows for one conversation, assuming no escaping and one token per character."""

    def count_tokens(positions) -> int:
        return sum(len(turns[position][1]) + 4 for position in positions)

    system = [0] if turns[0][0] == "system" else []
    windows, start = [], len(system)
    while start < len(turns) or not windows:
        history_start = start
        stop = min(start + 1, len(turns))
        while (
            history_start > max(len(system), start - budget.history_turns)
            and count_tokens(range(history_start - 1, start)) <= budget.history_tokens
            and count_tokens([*system, *range(history_start - 1, stop)])
            <= budget.tokens
        ):
            history_start -= 1
        while stop < len(turns) and stop % budget.section_turns:
            if count_tokens([*system, *range(history_start, stop + 1)]) > budget.tokens:
                break
            stop += 1
        text = ""
        spans = []
        included = [*system, *range(history_start, stop)]
        for position in included:
            role, content = turns[position]
            text += f"<turn>{role}<says>"
            if role == "assistant" and position >= start:
                spans.append({"start": len(text), "length": len(content)})
            text += f"{content}</turn>\n"
        first_turn, num_repeated = (
            (start, len(system) + start - history_start) if windows else (0, 0)
        )
        windows.append(
            (
                first_turn,
                text,
                num_repeated,
                spans,
                count_tokens(included),
                count_tokens(included) > budget.tokens,
            )
        )
        start = stop
    return windows


def compute_input_digests(rows: list[tuple]) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return sort_rows(digests)


@pytest.mark.parametrize(
    "budget",
    [WindowBudget(50, 20, 2, 8), WindowBudget(40, 0, 0), WindowBudget(70, 60, 5, 2)],
)
def test_windows_match_sequential_reference(spark, budget):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, num_turns in enumerate([1, 1, 1, 1, 2, 2, 3, 8, 9, 9, 40, 700]):
        later_roles = rng.choices(
            ["user", "assistant", "system"], [4, 4, 1], k=num_turns - 1
        )
        roles = [["system", "user"][conv_id % 2], *later_roles]
        turns = [
            (role, "é\U0001f41d" * rng.choice([0, 1, 2, 3, 5, 8, 40])) for role in roles
        ]
        rows += [
            (conv_id, 37 * position - 5000, *turn)
            for position, turn in enumerate(turns)
        ]
        expected += [(conv_id, *window) for window in reference_windows(turns, budget)]
    turns = make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    assert (
        collect_sorted_rows(format_conversations(turns, budget, length("text")))
        == expected
    )


def test_injected_markers_nulls_ties_and_duplicates_round_trip(spark):
    rng = random.Random(2)
    roles = ["system", "user", "assistant", "assistant", None, *INJECTION_TEXTS[:3]]
    rows = [
        (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, -(2**63), 2**63 - 1, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in EDGE_CASE_TEXTS + INJECTION_TEXTS * 6
    ]
    rows += rows[-5:]
    digests = conversation_digests(
        with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows)),
        WindowBudget(60, 30, 3, 4),
    )
    assert collect_sorted_rows(
        digests.drop("formatted_chars", "n_windows")
    ) == compute_input_digests(rows)
    assert (
        collect_sorted_rows(format_conversations(make_df(spark, TURNS_SCHEMA, [])))
        == []
    )


def test_short_conversations_shuffle_once_when_input_includes_long_conversation(spark):
    rows = [
        (conv_id, turn, "user", "hello")
        for conv_id, num_turns in enumerate([2, 3, 20])
        for turn in range(num_turns)
    ]
    short_df, long_df = format_conversations_by_size(
        make_df(spark, TURNS_SCHEMA, rows), WindowBudget(section_turns=4)
    )
    window_counts = short_df.groupBy("conv_id").count()
    assert (
        window_counts._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert collect_sorted_rows(window_counts) == [
        (0, 1),
        (1, 1),
    ] and collect_sorted_rows(long_df.groupBy("conv_id").count()) == [(2, 5)]


def test_conversations_table_round_trips_without_python_udfs(spark, sample_dir):
    turns = read_table(spark, sample_dir, "conversations")
    digests = conversation_digests(turns)
    assert collect_sorted_rows(
        digests.drop("formatted_chars", "n_windows")
    ) == compute_input_digests(collect_sorted_rows(turns))
    assert not digests.where("n_windows > 1").isEmpty()
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
