"""Exact copies, near copies and repeated lines against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from snapdiff.llm import exact_dedup
from snapdiff.llm import near_duplicates as near_duplicates_module
from snapdiff.llm.components import connected_components
from snapdiff.llm.exact_dedup import exact_groups
from snapdiff.llm.line_dedup import drop_repeated_lines
from snapdiff.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, line_hash string, row string"


def _docs(spark, texts):
    """Documents by id, with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)


def _words(rng, n):
    return [rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(40)) for _ in range(n)]


def _copies(seed, count=60):
    """Made-up texts: originals, near copies with a few words changed, exact copies and odd ones."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count // 6):
        words = _words(rng, rng.randrange(6, 120))
        texts.append(" ".join(words))
        for changes in (0, 1, 2, 5):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    texts += [None, None, "", " \n", "One", "one", "ONE two", "one two", "x " * 30_000, "x " * 30_000 + "y"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_exact_groups_keep_the_largest_id(spark):
    texts = _copies(1)
    same = {}
    for i, t in texts:
        same.setdefault(t or "", []).append(i)
    want = {
        (i, max(g := same[t or ""]), len(g), i == max(g), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts
    }
    assert {tuple(r) for r in exact_groups(_docs(spark, texts)).collect()} == want


def test_exact_groups_over_more_rows_than_a_filter_serves(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_BITS", 1 << 13)
    texts = [(i, f"text {i % 1500}") for i in range(2000)]
    found = exact_groups(_docs(spark, texts)).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == {
        (i, i + 1500 if i < 500 else i, 2 if i < 500 or i >= 1500 else 1) for i in range(2000)
    }


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_match_all_pairs(spark, seed):
    texts = _copies(seed)
    sets = {i: _shingles(t) for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    docs = _docs(spark, texts)
    want = {(i, len(sets[i]), root[i], root[i] == i) for i in sets}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want
    kept = drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in root if root[i] == i)


def test_a_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(5)
    words = _words(rng, 100)
    texts = [(0, " ".join(words))]
    for i in range(1, 700):
        copy = list(words)
        copy[rng.randrange(100)] = f"new{i}"
        texts.append((i, " ".join(copy)))
    assert {r["component_id"] for r in near_duplicates(_docs(spark, texts)).collect()} == {0}


def test_a_bucket_of_documents_that_stay_apart_is_compared_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 8)
    seen = []
    placed = spark.createDataFrame([(1, n, n if n < 60 else 60) for n in range(100)], "bucket long, node long, root long")
    for row in near_duplicates_module._in_pairs_of_blocks(placed).collect():
        seen.append(((row["first"], row["second"]), row["node"], row["block"]))
    groups = {}
    for pair, node, block in seen:
        groups.setdefault(pair, {})[node] = block
    assert max(map(len, groups.values())) < 40
    met = set()
    for (first, second), held in groups.items():
        for a, b in itertools.combinations(sorted(held), 2):
            if held[a] != held[b] or (held[a] == first and second == first + 1):
                met.add((a, b))
    assert met >= {(a, b) for a, b in itertools.combinations(range(100), 2) if a < 60}


def test_near_copies_that_only_later_comparisons_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 4)
    monkeypatch.setattr(near_duplicates_module, "HUBS", 1)
    rng = random.Random(8)
    shared, texts = _words(rng, 120), []
    for i in range(40):
        own = _words(rng, 60)
        texts += [(2 * i, " ".join(shared + own)), (2 * i + 1, " ".join([*shared, *own[:-1], "end"]))]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(_docs(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(80)}


def test_small_sets_are_linked_whatever_their_sketches_say():
    rng = np.random.default_rng(4)
    alone, together = np.zeros(2, np.int64), np.arange(2)
    misled = 0
    for _ in range(3000):
        hashes = rng.integers(0, 2**64 - 1, 8, np.uint64)
        sets = [np.sort(hashes[:7]), np.sort(hashes[1:])]
        sketches = np.stack([near_duplicates_module.odd_sketch(s) for s in sets])
        misled += near_duplicates_module.estimates(sketches, np.array([7.0, 7.0]))[0, 1] < near_duplicates_module.PLAUSIBLE
        assert near_duplicates_module.block_links(together, sketches, sets, together, alone) == [(0, 1)]
    assert misled


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(201)} | {(500, 500), (501, 500)}


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(short == long[:i] + long[i + 1 :] for i in range(len(long)))


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(3)
    base = [_words(rng, rng.choice([2, 4, 7, 10, 11, 14, 30])) for _ in range(25)]
    lines = []
    for words in base * 3:
        copy, edit = list(words), rng.choice(["none", "insert", "delete", "replace", "two"])
        at = rng.randrange(len(copy))
        if edit == "insert":
            copy.insert(at, "new")
        elif edit == "delete":
            del copy[at]
        elif edit != "none":
            copy[at] = "other"
        if edit == "two":
            copy.append("more")
        lines.append(" ".join(copy))
    rng.shuffle(lines)
    texts = [(i, "\n".join(lines[i * 5 : i * 5 + 5])) for i in range(15)] + [(90, None), (91, ""), (92, "\n\n")]
    seen, want = [], {}
    for i, text in texts:
        left = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            repeats = len(words) >= 4 and any(
                words == w or (min(len(words), len(w)) >= 10 and _one_edit(words, w)) for w in seen
            )
            seen.append(words)
            if not repeats:
                left.append(line)
        want[i] = None if text is None else "\n".join(left)
    docs = _docs(spark, texts)
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "gone"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == want


def test_empty_tables(spark):
    docs = _docs(spark, [])
    for operator in (exact_groups, near_duplicates, drop_near_duplicates, drop_repeated_lines):
        assert operator(docs).collect() == []
