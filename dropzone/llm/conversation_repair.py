"""Repair of conversation structure with the cheapest edits, by block tables.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. Each turn is kept, given another role or deleted, and empty
turns may be inserted; blank and repeated turns must go. The cheapest edits
follow from four costs at each place in a conversation: those of finishing it
from each of the four states that the turns before can have left behind.

These costs differ by a bounded amount, so less their smallest they take few
values. Tables list, for each of these values and every possible block of
``BLOCK`` turns, the value on the other side of the block (the method of the
Four Russians). A conversation is read from its end, one lookup a block; then
each block is expanded backward into the costs at its turns, which lets the
edits be chosen from the front, the first in the alphabet among equals.

A conversation may hold any share of all turns. Turns are dealt out in order,
so a long one lies in several parts. For these, each part first states what it
does to any costs behind it and any state before it, which takes little room,
and the parts are then solved side by side like whole conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.tables import materialize

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
BLOCK = 3

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = 4
# The user or assistant turn that may follow each state, the state behind it, and the cost of finishing by inserts.
FOLLOWS, BEHIND, FINISH = "uuau", (2, 2, 3, 2), (0, 2 * INSERT_COST, INSERT_COST, 0)
# Kinds of turns: 0 must go; then system, user, assistant and other roles; then the same, truncated.
ROLES = "sua?"
KINDS = 1 + 2 * len(ROLES)
LEGAL = ("su", "ua", "au")

_SPACE = " \t\n\v\f\r"


class BlockTables:
    """Every value of the four costs, what a turn or a block of turns makes of it, and the edits it leads to."""

    def __init__(self) -> None:
        self.values = [FINISH]
        numbers = {FINISH: 0}
        self.turn: list[list[int]] = []
        # edits, roles written and state behind, for a value behind a turn, a kind and a state before it
        self.edits: list[list[list[tuple[str, str, int]]]] = []
        for behind in self.values:  # grows while it is read
            self.turn.append([])
            self.edits.append([])
            for kind in range(KINDS):
                before, edits = _solve_turn(behind, kind)
                if before not in numbers:
                    numbers[before] = len(self.values)
                    self.values.append(before)
                self.turn[-1].append(numbers[before])
                self.edits[-1].append(edits)
        turn = np.array(self.turn)
        block = np.arange(len(self.values))[:, None]
        for _ in range(BLOCK):  # each round puts one turn before those so far
            block = np.concatenate([turn[block, kind] for kind in range(KINDS)], axis=1)
        self.block = block.tolist()


def _solve_turn(behind: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], list[tuple[str, str, int]]]:
    """Costs before a turn, less their smallest, and the edits to take from each state, up to the turn's own."""
    role = ROLES[(kind - 1) % len(ROLES)] if kind else None
    damage = TRUNCATED_COST if kind > len(ROLES) else 0
    options: list[dict[str, tuple[int, str, int]]] = []
    for state in range(STATES):
        own = {"D": (DELETE_COST + behind[state], "", state)}
        if role == FOLLOWS[state]:
            own["K"] = (damage + behind[BEHIND[state]], role, BEHIND[state])
        elif role == "s" and state == 0:
            own["K"] = (damage + behind[1], role, 1)
        if role:
            own["R"] = (REROLE_COST + damage + behind[BEHIND[state]], FOLLOWS[state], BEHIND[state])
        options.append(own)
    costs = [min(cost for cost, _, _ in own.values()) for own in options]
    for _ in range(STATES):
        costs = [min(cost, INSERT_COST + costs[BEHIND[state]]) for state, cost in enumerate(costs)]
    edits = []
    for state in range(STATES):
        taken, written = "", ""
        while taken[-1:] in ("", "I"):
            choices = options[state] | {"I": (INSERT_COST + costs[BEHIND[state]], FOLLOWS[state], BEHIND[state])}
            edit = min(e for e, (cost, _, _) in choices.items() if cost == costs[state])
            _, role_written, state = choices[edit]
            taken, written = taken + edit, written + role_written
        edits.append((taken, written, state))
    least = min(costs)
    return tuple(cost - least for cost in costs), edits


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    """The tables, computed once in each worker."""
    return BlockTables()


def turn_kinds(initials: str, faults: str) -> list[int]:
    """Kind of each turn from its role's initial (blank for none) and its fault (``b``, ``d``, ``t`` or ``-``)."""
    role = {initial: 1 + i for i, initial in enumerate(ROLES)}
    return [0 if fault in "bd" else role.get(initial, len(ROLES)) + len(ROLES) * (fault == "t") for initial, fault in zip(initials, faults)]


def repair(kinds: list[int], behind: int = 0, state: int = 0, last: bool = True) -> list[tuple[str, str]]:
    """Edits at each turn and the roles they write, for turns between a state and a numbered value of the costs.

    Inserts stand with the turn they come before; behind the ``last`` turn of
    a conversation they stand with that turn.
    """
    tables = block_tables()
    first = len(kinds) % BLOCK  # turns before the first whole block
    values = [behind]
    for at in range(len(kinds) - BLOCK, -1, -BLOCK):
        block = (kinds[at] * KINDS + kinds[at + 1]) * KINDS + kinds[at + 2]
        values.append(tables.block[values[-1]][block])
    out: list[tuple[str, str]] = []
    for start, stop in [(0, first)] * (first > 0) + [(at, at + BLOCK) for at in range(first, len(kinds), BLOCK)]:
        inner = [values[(len(kinds) - stop) // BLOCK]]
        for kind in reversed(kinds[start + 1 : stop]):
            inner.append(tables.turn[inner[-1]][kind])
        for kind, value in zip(kinds[start:stop], reversed(inner)):
            edits, roles, state = tables.edits[value][kind][state]
            out.append((edits, roles))
    while last and out and FINISH[state]:
        out[-1] = out[-1][0] + "I", out[-1][1] + FOLLOWS[state]
        state = BEHIND[state]
    return out


def passage(kinds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """What turns do to any value behind them (the value before them) and to any state before them, for each value behind."""
    tables = block_tables()
    turn = np.array(tables.turn)
    move = np.array([[[state for _, _, state in kind] for kind in value] for value in tables.edits])
    values = np.empty((len(kinds) + 1, len(turn)), np.int16)
    values[-1] = np.arange(len(turn))
    for i in range(len(kinds) - 1, -1, -1):
        values[i] = turn[values[i + 1], kinds[i]]
    states = np.tile(np.arange(STATES), (len(turn), 1))
    for i, kind in enumerate(kinds):
        states = move[values[i + 1][:, None], kind, states]
    return values[0], states


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns in order: ``at`` rises along each conversation, and its upper bits number the part that holds the turn."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.where("conv_id is not null").withColumn("row", F.monotonically_increasing_id())  # splits large groups of copies
    order = ["conv_id", "turn", "role", "text", "row"]
    trimmed = F.rtrim("text", F.lit(_SPACE))
    return materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "conv_id",
            "turn",
            "role",
            "text",
            F.monotonically_increasing_id().alias("at"),
            F.when(trimmed == "", "b").when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
            F.sha2(F.concat_ws(":", F.sha2("role", 256), "text"), 256).alias("digest"),
        ),
        "ordered-turns",
    )


def _parts(ordered: DataFrame) -> DataFrame:
    """Turns of each conversation in each part: positions, roles' initials and faults, without their texts."""
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    turns = ordered.select("conv_id", "at", initial.alias("initial"), "fault").join(first, "at", "left")
    part = F.shiftright("at", 33)
    held = F.array_sort(F.collect_list(F.struct("at", "initial", fault.alias("fault"))))  # at most the turns of one part
    parts = turns.groupBy("conv_id", part.alias("part")).agg(held.alias("turns"))
    return materialize(
        parts.select(
            "conv_id",
            "part",
            F.col("turns.at").alias("at"),
            F.array_join("turns.initial", "").alias("initials"),
            F.array_join("turns.fault", "").alias("faults"),
        ),
        "conversation-parts",
    )


def _borders(parts: DataFrame) -> DataFrame:
    """For each part of a conversation that lies in several: the state before it, the costs behind it, and its neighbours."""

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [passage(turn_kinds(i, f)) for i, f in zip(batch["initials"], batch["faults"])]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"],
                    "part": batch["part"],
                    "ends": batch["initials"].str[-1],
                    "before": [v.tolist() for v, _ in found],
                    "states": [s.ravel().tolist() for _, s in found],
                }
            )

    def connect(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part", ignore_index=True)
        behind, state, states = [0], 0, []
        for before in reversed(parts["before"].tolist()[1:]):
            behind.append(int(before[behind[-1]]))
        behind.reverse()
        for value, moves in zip(behind, parts["states"]):
            states.append(state)
            state = int(moves[value * STATES + state])
        last = parts.index == len(parts) - 1
        return pd.DataFrame(
            {"conv_id": parts["conv_id"], "part": parts["part"], "behind": behind, "state": states, "last": last, "previous": parts["ends"].shift(1)}
        )

    several = parts.groupBy("conv_id").count().where("count > 1").select("conv_id")  # fewer than there are parts
    held = parts.join(several, "conv_id", "left_semi").select("conv_id", "part", "initials", "faults")
    summed = held.mapInPandas(passages, "conv_id long, part long, ends string, before array<int>, states array<int>")
    return summed.groupBy("conv_id").applyInPandas(
        connect, "conv_id long, part long, behind int, state int, last boolean, previous string"
    )


def _solved(parts: DataFrame) -> DataFrame:
    """Edits of every part: one letter for each, the turn they belong to and the roles they write."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part in batch.itertuples():
                found = repair(turn_kinds(part.initials, part.faults), part.behind, part.state, part.last)
                written = [(at, e) for at, (edits, _) in zip(part.at, found) for e in edits if e != "D"]
                roles = (part.previous or "") + part.initials
                illegal = sum(roles[i : i + 2] not in LEGAL for i in range(len(roles) - 1))
                audit = "".join(edits for edits, _ in found)
                lost = sum("D" not in edits for (edits, _), fault in zip(found, part.faults) if fault == "t")
                rows.append((part.conv_id, part.part, audit, illegal, lost, [w[0] for w in written], [w[1] for w in written],
                             list("".join(roles for _, roles in found))))
            yield pd.DataFrame(rows, columns=["conv_id", "part", "audit", "illegal", "truncated_left", "at", "edits", "roles"])

    whole = parts.join(_borders(parts), ["conv_id", "part"], "left").select(
        "conv_id", "part", "at", "initials", "faults",
        F.coalesce("behind", F.lit(0)).alias("behind"), F.coalesce("state", F.lit(0)).alias("state"),
        F.coalesce("last", F.lit(True)).alias("last"), F.coalesce("previous", F.lit("")).alias("previous"),
    )
    return materialize(
        whole.mapInPandas(
            run,
            "conv_id long, part long, audit string, illegal long, truncated_left long, at array<long>, edits array<string>, roles array<string>",
        ),
        "repaired-parts",
    )


def _written(ordered: DataFrame, solved: DataFrame) -> DataFrame:
    edits = solved.select(F.posexplode(F.arrays_zip("at", "edits", "roles")).alias("place", "e")).select("place", "e.*")
    role = F.when(F.col("edits") == "K", F.col("role")).when(F.col("roles") == "u", "user").otherwise("assistant")
    text = F.when(F.col("edits") == "I", "").otherwise(F.col("text"))
    return ordered.join(edits, "at").select("conv_id", "turn", "at", "place", "edits", role.alias("role"), text.alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Sound conversations made from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with the cheapest edits.

    Returns ``conv_id``, ``position`` (rises along a conversation, with gaps),
    ``turn`` (for an inserted turn that of a neighbour), ``role``, ``text`` and
    ``edit``: K kept, R given another role, I inserted. Turns without ``conv_id``
    are left out; see :func:`audit_conversations` for the order and the faults.
    """
    ordered = _ordered(turns)
    written = _written(ordered, _solved(_parts(ordered)))
    return written.select("conv_id", F.struct("at", "place").alias("position"), "turn", "role", "text", F.col("edits").alias("edit"))


def _digests(written: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, hashed as a stream, so no conversation is held in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.string()))], names=["conv_id", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names=["conv_id", "digest"])

    lines = written.select("conv_id", F.concat_ws(":", "role", "text").alias("line"), "at", "place")
    stream = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place").select("conv_id", "line")
    return stream.mapInArrow(run, "conv_id long, digest string")


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of each ``conv_id`` in ``conversations``, from its ``turns``.

    Turns are taken by ``turn``, nulls first, then by role and text; a null
    role or text counts as one space. The first fault of a turn counts: blank
    (no text), duplicate (role and text seen earlier in the conversation) or
    truncated (does not end in ``.``, ``!`` or ``?``). Columns:

    - ``gaps``: turn numbers missing between the smallest and the largest
    - ``blank``, ``duplicate``, ``truncated``: turns with that fault
    - ``illegal``: neighbouring turns whose roles cannot follow each other
    - ``cost``, ``audit``: the cheapest edits, D, I, K and R in order, the first in the alphabet among equals
    - ``repaired_sha256``: digest of the repaired ``role:text`` lines

    A conversation without turns has zeros, no edits and the digest of an
    empty text. A null ``conv_id`` has no row.
    """
    ordered = _ordered(turns)
    parts = _parts(ordered)
    solved = _solved(parts)
    numbered = ordered.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")
    )
    faults = parts.groupBy("conv_id").agg(
        *[F.sum(F.char_length("faults") - F.char_length(F.replace("faults", F.lit(f), F.lit("")))).alias(name)
          for f, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    )
    edits = solved.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("truncated_left").alias("left"),
        F.array_join(F.array_sort(F.collect_list(F.struct("part", "audit")))["audit"], "").alias("audit"),
    )
    count = {e: F.char_length("audit") - F.char_length(F.replace("audit", F.lit(e), F.lit(""))) for e in "DIR"}
    cost = DELETE_COST * count["D"] + INSERT_COST * count["I"] + REROLE_COST * count["R"] + TRUNCATED_COST * F.col("left")
    report = conversations.where("conv_id is not null").select("conv_id").distinct()
    for table in (numbered, faults, edits.withColumn("cost", cost), _digests(_written(ordered, solved))):
        report = report.join(table, "conv_id", "left")
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = hashlib.sha256(b"").hexdigest()
    return report.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.lit(empty)).alias("repaired_sha256"))
