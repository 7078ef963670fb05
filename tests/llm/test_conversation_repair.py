"""Repairs of small conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from snapdiff.llm import conversation_repair, jobs


def _faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        said = re.sub(r"[ \t-\r]", "", text)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _search(rows):
    """Cheapest edits by a search in order of cost and edits over whole repaired conversations."""
    faults = _faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (at, roles[-1:] if roles != "s" else "S") in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:] if roles != "s" else "S"))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role[0], (*lines, role + ":")))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + 5 * (faults[at] == "truncated")
                heapq.heappush(queue, (more, audit + "K", at + 1, roles + own[:1], (*lines, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (more + 1, audit + "R", at + 1, roles + role[0], (*lines, f"{role}:{text}")))


def _conversations():
    # Made-up turns, damaged on purpose.
    rng = random.Random(3)
    texts = ["Yes.", "No!", "cut of", " \n", "", "Why? ", "é."]
    rows = {c: [] for c in (*range(150), None)}
    for conv, turns in rows.items():
        for turn in range(rng.randrange(0, 9)):
            number = None if rng.random() < 0.1 else turn + 3 * (turn > 4)
            text = rng.choice(texts) if rng.random() < 0.4 else f"{turn} {conv}."
            turns.append((number, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), text))
    rows[7] = [(t, "user" if t % 3 else "assistant", f"{t}.") for t in range(60)]
    return {c: sorted(r, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest())) for c, r in rows.items()}


def test_repairs_are_the_cheapest_edits(spark, monkeypatch):
    # Chunks of four turns, so that most conversations span several.
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", 2)
    convs = _conversations()
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(c, *t) for c, rows in convs.items() for t in rows], schema)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = {r["conv_id"]: r for r in jobs.repair_reports(turns, ids).collect()}
    assert len(found) == len(convs)
    for conv, rows in convs.items():
        cost, audit, repaired = _search(rows)
        row = found[conv]
        assert (row["cost"], row["audit"]) == (cost, audit), (conv, rows)
        assert row["repaired_sha256"] == hashlib.sha256(repaired.encode()).hexdigest()
        assert [row["blank"], row["duplicate"], row["truncated"]] == [_faults(rows).count(f) for f in conversation_repair.FAULTS[1:]]
        numbers = [t for t, _, _ in rows if t is not None]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        roles = [r[:1] for _, r, _ in rows]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_repaired_turns_alternate(spark):
    turns = spark.createDataFrame([(c, *t) for c, rows in _conversations().items() for t in rows], "conv_id long, turn int, role string, text string")
    repaired = conversation_repair.repaired_turns(conversation_repair.repair(turns)).collect()
    roles = {}
    for row in sorted(repaired, key=lambda r: (r["place"], r["at"])):
        roles[row["conv_id"]] = roles.get(row["conv_id"], "") + row["role"][0]
    assert roles and all(re.fullmatch("s?(ua)+", r) for r in roles.values())
    assert conversation_repair.repair(turns.limit(0)).isEmpty()
