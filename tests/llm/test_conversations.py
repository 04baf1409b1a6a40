"""All turns here are made up for the tests."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostlens.llm.conversations import COSTS, TRUNCATED_COST, Turn, apply_edits, cheapest_edits, find_faults, repair_conversations

ROLES = st.sampled_from(["system", "user", "assistant", "tool", " ", ""])
FAULTS = st.sampled_from(["", "", "", "truncated", "blank", "duplicate"])


def by_trying_all(turns):
    best = None
    stack = [(0, 0, 0, "", "")]
    while stack:
        at, inserts, cost, edits, roles = stack.pop()
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
        if inserts < 2:
            stack += [(at, inserts + 1, cost + COSTS["I"], edits + "I", roles + r) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            more = TRUNCATED_COST if turn.fault == "truncated" else 0
            stack.append((at + 1, inserts, cost + COSTS["D"], edits + "D", roles))
            if turn.fault not in ("blank", "duplicate"):
                stack.append((at + 1, inserts, cost + more, edits + "K", roles + (turn.role[:1] or "?")))
                stack += [(at + 1, inserts, cost + COSTS["R"] + more, edits + "R", roles + r) for r in "ua"]
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.builds(Turn, ROLES, st.just("x"), FAULTS), max_size=5))
def test_no_repair_is_cheaper(turns):
    cost, edits = cheapest_edits(turns)
    assert (cost, edits) == by_trying_all(turns)
    roles = "".join(role[0] for role, _ in apply_edits(turns, edits))
    assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversation():
    turns = [Turn("user", str(n)) for n in range(3_001)]
    cost, edits = cheapest_edits(turns)
    assert cost == 1_500 + 2 and len(edits) == 3_001 and edits.count("D") == 1


def test_first_fault_counts():
    turns = [("user", "Hi."), ("user", " \n"), ("user", "Hi."), ("user", " \n"), ("user", "Hi"), ("user", "Hi! \t"), ("assistant", "Hi.")]
    assert [t.fault for t in find_faults(turns)] == ["", "blank", "duplicate", "blank", "truncated", "", ""]


def test_reports(spark):
    rows = [
        (1, 0, "user", "Why?", 0), (1, 1, "assistant", "So.", 0),
        (2, 4, "assistant", "Yes.", 0), (2, 1, "user", "Well?", 0), (2, 2, "user", "Well?", 0),
        (3, None, "user", None, 0), (3, None, None, "Odd.", 0),
        (None, 7, "user", "Alone.", 0), (2**60 + 1, 0, "system", "Rules.", 0),
    ]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int"))
    found = {r["conv_id"]: (*r[1:8], [tuple(t) for t in r["repaired"]]) for r in got.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Why?"), ("assistant", "So.")]),
        2: (1, 0, 1, 0, 1, 2, "KDK", [("user", "Well?"), ("assistant", "Yes.")]),
        3: (0, 1, 0, 0, 1, 4, "DD", []),
        None: (0, 0, 0, 0, 0, 2, "D", []),
        2**60 + 1: (0, 0, 0, 0, 0, 2, "D", []),
    }


@pytest.mark.parametrize("kind", ["long", "string"])
def test_no_conversations(spark, kind):
    assert repair_conversations(spark.createDataFrame([], f"conv_id {kind}, turn long, role string, text string")).count() == 0
