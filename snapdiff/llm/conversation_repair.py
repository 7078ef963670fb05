"""Repair the structure of conversations with the fewest changes.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Turns
can be kept, given another role, deleted, or inserted empty. Blank and repeated turns have to go; a turn that breaks
off may stay at a price. The cheapest edits form a path through four states: nothing yet, after the system turn,
after a user turn, after an assistant turn.

Hirschberg's method finds the path in linear space. Costs from the start and costs to the end, one per state, meet in
the middle; the state where their sum is least is a point of the path, and both halves are solved the same way. Where
several paths are as cheap, ranks carried along with the costs choose the one whose edits come first in ASCII order.

Turns are put in order across the cluster and cut into chunks. For a conversation that spans several chunks, each
chunk is first reduced to one table of costs between states. The same method over these tables gives the states at
the chunks' borders, and then every chunk is solved on its own. So no task holds a whole long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from snapdiff.functions.frames import broadcast_if_small
from snapdiff.llm.tables import stored

# Price of each edit: keep, give another role, delete, insert; and of a turn that breaks off and isn't deleted.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
BROKEN_OFF = 5
FAULTS = ("", "blank", "duplicate", "truncated")
# States by the last turn's role, and the role that has to follow. Only the first turn may be the system's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (START, ASSISTANT)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
CHUNK_BITS = 12
SPACE = r"\x20\x09-\x0D"

# A step lists what may happen at a turn: (state before, state after, cost, edits). Edits of one state before are
# compared as text; none of a step's texts is the beginning of another, so that whole paths compare step by step.
Step = list[tuple[int, int, int, str]]


def _insertions(state: int) -> Iterator[tuple[int, int, str]]:
    """The states that inserted turns lead to, each with its cost and edits."""
    edits = ""
    for _ in range(3):
        yield state, COSTS["I"] * len(edits), edits
        state, edits = NEXT[state], edits + "I"


def turn_step(initial: str, fault: str) -> Step:
    """What may happen at a turn whose role has this initial."""
    found = []
    for before in range(4):
        for state, cost, edits in _insertions(before):
            found.append((before, state, cost + COSTS["D"], edits + "D"))
            if fault in ("blank", "duplicate"):
                continue
            extra = cost + (BROKEN_OFF if fault == "truncated" else 0)
            found.append((before, NEXT[state], extra + COSTS["R"], edits + "R"))
            role = INITIALS.get(initial)
            if role == NEXT[state] or (state, role) == (START, SYSTEM):
                found.append((before, role, extra + COSTS["K"], edits + "K"))
    return found


STEPS = {(i, f): turn_step(i, f) for i in ("s", "u", "a", "") for f in FAULTS}
LAST = [(before, state, cost, edits) for before in range(4) for state, cost, edits in _insertions(before)]


def _forward(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """Least cost from ``start`` to each state, and the rank of its edits among those of all states."""
    best = {start: (0, 0)}
    for step in steps:
        reached: dict[int, tuple[int, int, str]] = {}
        for before, after, cost, edits in step:
            if before in best:
                way = (best[before][0] + cost, best[before][1], edits)
                if after not in reached or way < reached[after]:
                    reached[after] = way
        order = sorted(reached, key=lambda s: reached[s][1:])
        best = {s: (reached[s][0], rank) for rank, s in enumerate(order)}
    return best


def _backward(steps: list[Step], ends: tuple[int, ...]) -> dict[int, int]:
    """Least cost from each state to one of ``ends``."""
    best = dict.fromkeys(ends, 0)
    for step in reversed(steps):
        reached: dict[int, int] = {}
        for before, after, cost, _ in step:
            if after in best and cost + best[after] < reached.get(before, 1 << 62):
                reached[before] = cost + best[after]
        best = reached
    return best


def cheapest(steps: list[Step], start: int = START, ends: tuple[int, ...] = ENDS) -> list[tuple[int, int, int, str]]:
    """The cheapest way through all steps, with the first edits in ASCII order among equally cheap ones."""
    if len(steps) <= 1:
        return [min((w for w in s if w[0] == start and w[1] in ends), key=lambda w: w[2:]) for s in steps]
    half = len(steps) // 2
    first, second = _forward(steps[:half], start), _backward(steps[half:], ends)
    middle = min((s for s in first if s in second), key=lambda s: (first[s][0] + second[s], first[s][1]))
    return cheapest(steps[:half], start, (middle,)) + cheapest(steps[half:], middle, ends)


def _steps(initials, faults, is_last: bool) -> list[Step]:
    steps = [STEPS[i if i in INITIALS else "", FAULTS[f]] for i, f in zip(initials, faults, strict=True)]
    return steps + [LAST] if is_last else steps


def _table(turns: pd.DataFrame) -> pd.DataFrame:
    """Costs between states over one chunk of one conversation; ranks stand for the edits."""
    turns = turns.sort_values("place")
    steps = _steps(turns["initial"], turns["fault"], turns["chunk"].iloc[0] == turns["last_chunk"].iloc[0])
    table = [(s, t, cost, rank) for s in range(4) for t, (cost, rank) in _forward(steps, s).items()]
    return turns[["conv", "chunk"]].head(1).assign(table=[[v for way in table for v in way]])


def _borders(tables: pd.DataFrame) -> pd.DataFrame:
    """The states at the borders of a conversation's chunks."""
    tables = tables.sort_values("chunk")
    ways = cheapest([[(*t[i : i + 3], str(t[i + 3])) for i in range(0, len(t), 4)] for t in map(list, tables["table"])])
    return tables[["conv", "chunk"]].assign(begins=[int(w[0]) for w in ways], ends=[int(w[1]) for w in ways])


def _roles(state: int, initial: str, edits: str) -> list[str | None]:
    """For each edit, the role that it gives a turn; null where a turn is kept or deleted."""
    found: list[str | None] = []
    for edit in edits:
        if edit == "K":
            state = INITIALS[initial]
        elif edit != "D":
            state = NEXT[state]
        found.append(None if edit in "DK" else ROLE_NAMES[state])
    return found


def _solve(turns: pd.DataFrame) -> pd.DataFrame:
    """Edits of all turns of a chunk, with the roles of those that are inserted or changed."""
    turns = turns.sort_values("place")
    edits, roles = [], []
    columns = ("conv", "initial", "fault", "begins", "ends", "ends_here")
    for _, rows in groupby(zip(*(turns[c] for c in columns), strict=True), key=lambda r: r[0]):
        _, initials, faults, begins, ends, ends_here = zip(*rows, strict=True)
        to = ENDS if ends[0] < 0 else (ends[0],)
        ways = cheapest(_steps(initials, faults, ends_here[0]), begins[0], to)
        texts = [w[3] for w in ways]
        if ends_here[0]:
            texts[-2:] = ["".join(texts[-2:])]
        edits += texts
        roles += [_roles(w[0], i, t) for w, i, t in zip(ways, initials, texts, strict=False)]
    return turns[["place"]].assign(edits=edits, roles=roles)


def repair(turns: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Every turn with its place, fault, edits and roles.

    ``turns`` has ``conv``, turn, role and text. A conversation's turns go by number, nulls first, then by role and
    text. ``place`` grows in that order. ``edits`` holds the letters of the edits at a turn (K keep, R give another
    role, D delete, I insert an empty turn), insertions around it included; ``roles`` the role that each gives. A
    turn's ``fault`` is the first that holds: blank, duplicate (role and text occurred before), truncated (doesn't
    end in ``.``, ``!`` or ``?``), else empty. Null roles and texts count as empty. Turns without a conversation
    form one together. An empty table gives none.
    """
    text = F.coalesce("text", F.lit(""))
    spread = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    given = turns.select(
        F.col(conv).alias("conv_id"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.md5(text).alias("digest"), F.monotonically_increasing_id().alias("row"),
    )
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "digest", "row"]
    ordered = given.repartitionByRange(spread, *order).sortWithinPartitions(*order).drop("row")
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")

    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    narrow = placed.select(
        key.alias("conv"), "place", F.shiftright("place", CHUNK_BITS).alias("chunk"), F.substring("role", 1, 1).alias("initial"),
        "role", "digest", (~F.col("text").rlike(rf"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACE}]*+\z")).alias("broken_off"),
    )
    firsts = narrow.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(F.col("broken_off"), 3).otherwise(0)
    marked = stored(
        narrow.join(firsts, "place", "left").select("conv", "place", "chunk", "initial", fault.alias("fault")), "faults"
    )

    # A chunk's border cuts at most one conversation, so there are fewer of these than chunks.
    chunks = marked.groupBy("conv").agg(F.min("chunk").alias("first_chunk"), F.max("chunk").alias("last_chunk"))
    long = broadcast_if_small(chunks.where("first_chunk < last_chunk").drop("first_chunk"))
    tables = marked.join(long, "conv").groupBy("conv", "chunk").applyInPandas(_table, "conv string, chunk long, table array<int>")
    borders = broadcast_if_small(
        tables.groupBy("conv").applyInPandas(_borders, "conv string, chunk long, begins int, ends int").join(long, "conv")
    )
    ends_here = F.coalesce(F.col("chunk") == F.col("last_chunk"), F.lit(True))
    known = marked.join(borders, ["conv", "chunk"], "left").select(
        *marked.columns, F.coalesce("begins", F.lit(START)).alias("begins"), F.coalesce("ends", F.lit(-1)).alias("ends"),
        ends_here.alias("ends_here"),
    )
    solved = known.groupBy("chunk").applyInPandas(_solve, "place long, edits string, roles array<string>")
    names = F.array(*map(F.lit, FAULTS))
    faults = marked.select("place", F.get(names, F.col("fault")).alias("fault"))
    return placed.drop("digest").join(faults, "place").join(solved, "place")


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, at, role and text, in the order of place and at."""
    letters = F.transform(F.sequence(F.lit(1), F.length("edits")), lambda i: F.substr("edits", i, F.lit(1)))
    each = repairs.select("*", F.posexplode(F.arrays_zip(letters.alias("edit"), F.col("roles").alias("name"))).alias("at", "e"))
    return each.where(F.col("e.edit") != "D").select(
        "conv_id", "place", "at", F.coalesce("e.name", "role").alias("role"),
        F.when(F.col("e.edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    """Running figures of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.found = dict.fromkeys(FAULTS, 0)
        self.illegal, self.initial, self.cost = 0, None, 0
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, turn, role: str, text: str, fault: str, edits: str, roles: list[str | None]) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns, self.last_turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        self.found[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.audit.append(edits)
        for edit, name in zip(edits, roles, strict=True):
            self.cost += COSTS[edit] + BROKEN_OFF * (fault == "truncated" and edit in "KR")
            if edit != "D":
                line = f"{name or role}:{'' if edit == 'I' else text}"
                self.digest.update((line if not self.lines else "\n" + line).encode())
                self.lines += 1

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        faults = (self.found[f] for f in FAULTS[1:])
        return gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def reports(repairs: DataFrame) -> DataFrame:
    """One row per conversation: its faults, edits (``audit``), their cost, and a digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring turns whose roles
    can't follow each other; both describe the conversation before its repair. Turns are read in order and none is
    kept, so a conversation may be of any length.
    """
    schema = f"conv_id {repairs.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    fields = ["turn", "role", "text", "fault", "edits", "roles"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["conv_id"], [r[f] for f in fields]) for b in batches for r in b.to_pylist())
        out = []
        for conv, turns in groupby(rows, key=lambda r: r[0]):
            report = _Report()
            for _, turn in turns:
                report.add(*turn)
            out.append((conv, *report.row()))
            if len(out) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["conv_id", *(f.split()[0] for f in REPORT.split(", "))]
    types = [to_arrow_type(repairs.schema["conv_id"].dataType), *[pa.int64()] * 6, pa.string(), pa.string()]
    by_conv = repairs.select("conv_id", "place", *fields).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return by_conv.mapInArrow(read, schema)
