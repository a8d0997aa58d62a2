"""Conversation repair against a search over all edits; the chat turns are made up for the tests."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from landline.llm.conversations import cheapest_edits, conversation_report

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns, inserts=2):
    """(cost, audit) of the best plan with at most ``inserts`` inserted turns between any two."""
    best = None
    options = [["D"] if t >> 2 in (1, 2) else ["D", "K", "Ru", "Ra"] for t in turns]
    fills = ["", "u", "a", "ua", "au"][: 1 + 2 * inserts]
    for edits in product(*options):
        for gaps in product(fills, repeat=len(turns) + 1):
            audit, roles, cost = "I" * len(gaps[0]), gaps[0], 2 * len(gaps[0])
            for turn, edit, gap in zip(turns, edits, gaps[1:]):
                audit += edit[0] + "I" * len(gap)
                roles += {"D": "", "K": "sua?"[turn & 3]}.get(edit, edit[1:]) + gap
                cost += {"D": 3, "K": 0}.get(edit, 2) + 2 * len(gap) + (turn >> 2 == 3 and edit != "D")
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_edits_are_the_cheapest_and_least(length):
    draw = np.random.default_rng(length)
    for _ in range(40):
        turns = bytes(draw.choice([0, 1, 2, 3, 13, 14, 12, 5, 10], length).tolist())
        assert cheapest_edits(turns) == all_edits(turns, 1 if length > 3 else 2)


def test_long_conversations_keep_their_order():
    assert cheapest_edits(bytes([0, *[1, 2] * 5000])) == (0, "K" * 10_001)
    cost, audit = cheapest_edits(bytes([1] * 999))
    assert cost == 1000 and len(audit.replace("I", "")) == 999


ROWS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day!"), (1, 1, "assistant", "Good day!"), (1, 4, "user", "And then"),
    (2, 0, "user", " \n"), (2, None, "system", "Be brief."), (3, 5, None, None), (4, 1, "tool", "42."), (4, 2, "assistant", "So 42."),
    (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."), (5, 0, "user", "Hello there."), (5, 9, "user", "Hello there."),
]


def test_report(spark):
    chats = spark.createDataFrame(ROWS, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 AS code", "'x' AS digest")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, None)], "conv_id int")
    rows = {r.conv_id: r for r in conversation_report(chats.repartition(3), ids).collect()}

    def digest(*turns):
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    hello, empty = ["user:Hello there.", "assistant:Good day!"], digest()
    assert tuple(rows[1])[1:] == (2, 0, 1, 1, 1, 6, "KKDD", digest(*hello))
    assert tuple(rows[2])[1:] == (0, 1, 0, 0, 0, 6, "DD", empty)
    assert tuple(rows[3])[1:] == (0, 1, 0, 0, 0, 3, "D", empty)
    assert tuple(rows[4])[1:] == (0, 0, 0, 0, 1, 2, "RK", digest("user:42.", "assistant:So 42."))
    assert tuple(rows[None])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Me."))
    assert tuple(rows[5])[1:] == (8, 0, 1, 0, 1, 5, "KDI", digest("user:Hello there.", "assistant:"))
    assert tuple(rows[6])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert conversation_report(chats.limit(0)).collect() == []
