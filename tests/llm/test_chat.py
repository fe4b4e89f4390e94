"""All chat turns in this file are synthetic test data."""

import random
import re
from itertools import groupby, pairwise, product

import pytest

from tests.llm.support import table, add_conflicting_columns
from tests.support.tables import read_rows
from tillstone.llm import jobs
from tillstone.llm.chat import ChatTemplate, RepairCosts, format_chats

SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(opening="<{role}:", closing=">", joint="+")
VALID_CHAT_PATTERN = r"(<system:[^>]*>)?(<user:[^>]*><assistant:[^>]*>)+"
ROLES = ("system", "user", "assistant")


def brute_force_min_cost(input_roles, costs):
    """Return the minimum repair cost over all possible assignments of roles to turns."""
    total_costs = []
    for roles in product(ROLES, repeat=len(input_roles)):
        if any(
            prev_role != "system" == curr_role
            for prev_role, curr_role in pairwise(roles)
        ):
            continue
        cost = costs.relabel * sum(
            role != input_role for role, input_role in zip(roles, input_roles)
        )
        for prev_role, curr_role in pairwise([None, *roles]):
            if prev_role == curr_role:
                cost += (
                    costs.merge
                    if curr_role == "system"
                    else min(costs.merge, costs.insert)
                )
            elif curr_role == "assistant" and prev_role != "user":
                cost += costs.insert
        total_costs.append(
            cost + costs.insert * {"system": 2, "user": 1, "assistant": 0}[roles[-1]]
        )
    return min(total_costs)


def group_parts_by_conversation(df):
    groups = groupby(sorted(df.collect()), lambda part: part.conv_id)
    return {conv_id: list(parts) for conv_id, parts in groups}


@pytest.mark.parametrize(
    ("costs", "part_turns"),
    [(RepairCosts(), 1024), (RepairCosts(merge=5, insert=3, relabel=1), 2)],
)
def test_repairs_every_role_sequence_at_minimum_cost(spark, costs, part_turns):
    sequences = [
        roles
        for length in range(1, 6)
        for roles in product([*ROLES, "tool"], repeat=length)
    ]
    rows = [
        (n, turn, role, f"é{turn}")
        for n, roles in enumerate(sequences)
        for turn, role in enumerate(roles)
    ]
    result = group_parts_by_conversation(
        format_chats(table(spark, rows, SCHEMA), costs, COMPACT_TEMPLATE, part_turns)
    )
    for conv_id, roles in enumerate(sequences):
        parts = result[conv_id]
        assert re.fullmatch(VALID_CHAT_PATTERN, "".join(part.text for part in parts))
        assert sum(part.cost for part in parts) == brute_force_min_cost(roles, costs)
        messages = [
            (role, part.text[start:end])
            for part in parts
            for role, start, end in part.spans
            if start < end
        ]
        assert [text for _, text in messages] == [
            f"é{turn}" for turn in range(len(roles))
        ]
        assert sum(part.n_relabelled for part in parts) == sum(
            new != old for (new, _), old in zip(messages, roles)
        )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (1, 5, " User ", "a"),
        (1, 5, " User ", "a"),
        (1, 5, "user", "b"),
        (1, None, None, "last"),
        (2, -1, "assistant", None),
        (3, 0, "user", long_text),
        (4, None, None, None),
        (None, 0, "user", "nobody's"),
    ]
    result = format_chats(
        add_conflicting_columns(table(spark, rows, SCHEMA)), template=COMPACT_TEMPLATE
    )
    assert {
        row.conv_id: (row.text, row.n_merged, row.n_relabelled, row.n_inserted)
        for row in result.collect()
    } == {
        1: ("<user:a+b><assistant:last>", 1, 1, 0),
        2: ("<user:><assistant:>", 0, 0, 1),
        3: (f"<user:{long_text}><assistant:>", 0, 0, 1),
        4: ("<user:><assistant:>", 0, 1, 1),
    }


def test_splits_long_conversation_without_increasing_repair_cost(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (1, turn // 700, rng.choice([*ROLES, None]), f"{turn}") for turn in range(3000)
    ]
    turns_df = table(spark, [*rows, *rows[:900], (2, 0, "user", "hi")], SCHEMA)
    unsplit, split = (
        group_parts_by_conversation(
            format_chats(turns_df, template=COMPACT_TEMPLATE, part_turns=n)
        )[1]
        for n in (10_000, 64)
    )
    assert [part.n_turns for part in split] == [64] * 46 + [56]
    assert sum(part.cost for part in split) == unsplit[0].cost
    text = "".join(part.text for part in split)
    assert re.fullmatch(VALID_CHAT_PATTERN, text) and re.findall(
        r"\d+", text
    ) == re.findall(r"\d+", unsplit[0].text)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [], SCHEMA)).collect() == []


def test_job_preserves_valid_turns(spark, corpus_dir):
    turns = sorted(
        read_rows(corpus_dir, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    expected = {}
    for conv_id, conv_turns in groupby(turns, lambda row: row["conv_id"]):
        messages = [(row["role"], row["text"]) for row in conv_turns]
        messages += [("assistant", "")] * (messages[-1][0] == "user")
        expected[conv_id] = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )
    assert {
        row.conv_id: row.text
        for row in jobs.chat_formatting(spark, corpus_dir).collect()
    } == expected
