from __future__ import annotations

import random
from itertools import product

from chargeflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def _all_repairs(codes: bytes):
    """Every way to edit the turns, with up to two insertions at each place."""
    inserts = ["", "u", "a", "ua", "au"]
    choices = []
    for code in codes:
        role, fault = divmod(code, 4)
        own = [(3, "D", "")]
        if fault not in (repair.BLANK, repair.DUPLICATE):
            extra = fault == repair.TRUNCATED
            own += [(extra, "K", "sua?"[role])] + [(2 + extra, "R", r) for r in "ua"]
        choices.append(own)
    for edits in product(*choices):
        for new in product(inserts, repeat=len(codes) + 1):
            roles, audit, cost = new[0], "I" * len(new[0]), sum(e[0] for e in edits) + 2 * sum(map(len, new))
            for (_, letter, role), more in zip(edits, new[1:]):
                roles, audit = roles + role + more, audit + letter + "I" * len(more)
            pairs = roles.removeprefix("s")
            if roles != "s" and pairs == "ua" * (len(pairs) // 2):
                yield cost, audit


def test_cheapest_repair_equals_trying_everything():
    draw = random.Random(3)
    cases = [bytes(draw.randrange(16) for _ in range(n)) for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3)]
    for codes in cases:
        assert repair.cheapest_repair(codes) == min(_all_repairs(codes)), codes


def test_long_conversations_are_repaired_as_a_whole():
    draw = random.Random(4)
    for n in (129, 300, 700):
        codes = bytes(draw.choice([4, 8, 4, 8, 8, 7, 5, 14, 0]) for _ in range(n))
        whole = next(iter(repair.derive(codes, {repair.START: (0, "")}, True).values()))
        assert repair.cheapest_repair(codes) == whole


# The chat turns below are made up for the test.
def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", ""), (1, 1, "user", "Hi!", ""), (1, 1, "user", "Hi!", ""), (1, 3, "assistant", "Hello", None),
        (2, 5, "assistant", "Yes.", ""), (3, None, None, None, ""), (4, 2, "user", " \n", ""), (None, 1, "user", "Who?", ""), (None, 2, "bot", "Me.", ""),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in repair.repair_report(docs).collect()}
    assert len(found) == 5
    assert found[1].audit == "KKDK"
    assert (found[1].gaps, found[1].duplicate, found[1].truncated, found[1].illegal, found[1].cost) == (1, 1, 1, 1, 4)
    assert (found[2].audit, found[2].cost) == ("IK", 2)
    assert (found[3].audit, found[3].cost, found[3].gaps) == ("", 0, 0)
    assert (found[4].audit, found[4].blank) == ("D", 1)
    assert (found[None].audit, found[None].illegal) == ("KR", 1)
    turns = repair.repaired_turns(docs, repair.find_repairs(docs)).where("conv_id = 1 or conv_id is null").orderBy("conv_id", "turn")
    assert [tuple(r)[1:] for r in turns.collect()] == [
        (0, "user", "Who?", "K"), (1, "assistant", "Me.", "R"),
        (0, "system", "Be brief.", "K"), (1, "user", "Hi!", "K"), (2, "assistant", "Hello", "K"),
    ]


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
