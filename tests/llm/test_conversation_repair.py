import hashlib
import random
from functools import lru_cache

import pytest

from dropzone.llm import conversation_repair as repairs

FOLLOW = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(kinds):
    """Cheapest edits by trying every one, least in the alphabet."""

    @lru_cache(None)
    def best(i, state, inserts):
        found = [(0, "")] if i == len(kinds) and state in (0, 3) else []
        steps = []
        if i < len(kinds):
            steps.append((2, "D", i + 1, state, 0))
            harm, own = 5 * (kinds[i] > 4), "sua?"[(kinds[i] - 1) % 4]
            if kinds[i]:
                steps += [(harm, "K", i + 1, FOLLOW.get((state, own)), 0)]
                steps += [(harm + 1, "R", i + 1, FOLLOW.get((state, role)), 0) for role in "ua"]
        steps += [(5, "I", i, FOLLOW.get((state, role)), inserts + 1) for role in "ua" if inserts < 3]
        for cost, edit, *following in steps:
            if following[1] is not None:
                rest = best(*following)
                found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=(10**9, ""))

    return best(0, 0, 0)[1]


def edits(found):
    return "".join(edit for edit, _ in found)


def test_repairs_match_an_exhaustive_search_whole_and_in_parts():
    rng = random.Random(3)
    for _ in range(1500):
        kinds = [rng.choice([0, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8]) for _ in range(rng.randint(2, 13))]
        assert edits(repairs.repair(kinds)) == cheapest(tuple(kinds))
        cut = rng.randint(1, len(kinds) - 1)
        behind = int(repairs.passage(kinds[cut:])[0][0])
        state = int(repairs.passage(kinds[:cut])[1][behind][0])
        parts = repairs.repair(kinds[:cut], behind, 0, False) + repairs.repair(kinds[cut:], 0, state)
        assert edits(parts) == cheapest(tuple(kinds))


# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
    (1, 5, "user", "no end"), (1, 6, "assistant", " \n"),
    (2, None, None, "Who?"), (2, 3, "assistant", "Me."), (2, None, "user", None),
    (3, 1, "assistant", "Alone."),
    (None, 1, "user", "Lost."),
]


@pytest.fixture()
def turns(spark):
    return spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, part string")


def test_audit(spark, turns):
    asked = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:-1] for r in repairs.audit_conversations(turns, asked).collect()}
    assert found == {
        1: (2, 1, 1, 1, 1, 6, "KKKDDD"),
        2: (0, 1, 0, 0, 1, 3, "RDK"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 0, 0, ""),
    }
    digests = {r.conv_id: r.repaired_sha256 for r in repairs.audit_conversations(turns, asked).collect()}
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi.").hexdigest()
    assert digests[3] == digests[4] == hashlib.sha256(b"").hexdigest()
    assert repairs.audit_conversations(turns.limit(0), asked.limit(0)).count() == 0


def test_repaired_turns(turns):
    found = repairs.repair_conversations(turns).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.role, r.text, r.edit) for r in found if r.conv_id == 2] == [(2, "user", "Who?", "R"), (2, "assistant", "Me.", "K")]


def test_a_conversation_that_lies_in_many_parts(spark):
    # made-up chat turns, a third of them copies
    rng = random.Random(5)
    rows = [(1, i, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", f"Line {i}.", f"open {i}"])) for i in range(900)]
    rows += [(1, 950, "user", "Again.")] * 450
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(8)
    whole = repairs.audit_conversations(turns, turns).first()
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        parts = repairs._parts(repairs._ordered(turns))
        assert parts.count() > 4
        assert repairs.audit_conversations(turns, turns).first() == whole
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert whole.duplicate >= 449
