"""Conversation repair against a plain cheapest-first search; all turns are made up for the tests."""

import heapq
import random
from hashlib import sha256
from itertools import groupby

from courierlens.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def _search(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cheapest edits, least audit first, by trying them one at a time."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, place, before = heapq.heappop(heap)
        if place == len(turns) and before in ("", "a"):
            return cost, audit
        if (place, before) in seen:
            continue
        seen.add((place, before))
        heapq.heappush(heap, (cost + 5, audit + "I", place, DUE[before]))
        if place == len(turns):
            continue
        role, fault = turns[place]
        heapq.heappush(heap, (cost + 2, audit + "D", place + 1, before))
        if fault in (None, "truncated"):
            stay = cost + 5 * (fault == "truncated")
            heapq.heappush(heap, (stay + 1, audit + "R", place + 1, DUE[before]))
            if role == DUE[before] or (role == "s" and not before):
                heapq.heappush(heap, (stay, audit + "K", place + 1, role))


def test_cheapest_edits_equal_a_plain_search():
    rng = random.Random(6)
    for _ in range(3000):
        turns = []
        for _ in range(rng.randint(0, 12)):
            again = turns and rng.random() < 0.5
            turns.append(turns[-1] if again else (rng.choice("suat "), rng.choice([None, None, None, *conversations.FAULTS])))
        runs = tuple((symbol, len(list(run))) for symbol, run in groupby(turns))
        assert conversations.cheapest_edits(runs) == _search(turns)


def test_long_runs_are_passed_at_once():
    cost, audit = conversations.cheapest_edits(((("u", None), 10_000), (("a", "blank"), 3)))
    assert cost == 5_006 and audit == "KR" * 5_000 + "DDD"


def _digest(*turns: str) -> str:
    return sha256("\n".join(turns).encode()).hexdigest()


def test_report_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi?", "x"), (1, 4, "assistant", "Yes.", "x"),
        # A lost answer, a repeated question and an answer cut short.
        (2, 0, "user", "One?", "x"), (2, 0, "user", "One?", "x"), (2, 1, "assistant", "Two. ", "x"),
        (2, 2, "user", "Three?", "x"), (2, 3, "assistant", "Fo", "x"),
        (3, None, None, None, None), (None, 0, "user", "A!", "x"), (None, 1, "user", "B!\n", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id bigint")
    found = {row[0]: tuple(row)[1:] for row in conversations.repair_digests(turns, ids).collect()}
    assert found == {
        1: (2, 0, 0, 0, 0, 0, "KKK", _digest("system:Be brief.", "user:Hi?", "assistant:Yes.")),
        2: (0, 0, 1, 1, 1, 6, "KDKDD", _digest("user:One?", "assistant:Two. ")),
        3: (0, 1, 0, 0, 0, 2, "D", _digest()),
        4: (0, 0, 0, 0, 0, 0, "", _digest()),
        None: (0, 0, 0, 0, 1, 1, "KR", _digest("user:A!", "assistant:B!\n")),
    }
    assert conversations.repair_report(turns.limit(0)).count() == 0
    repaired = conversations.repaired_turns(turns, conversations.repair_report(turns)).where("conv_id = 1")
    assert [row.position for row in repaired.collect()] == [0, 1, 2]
