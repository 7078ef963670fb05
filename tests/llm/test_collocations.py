"""Phrases against a plain count, and filters against what they were given."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from snapdiff.llm import collocations


def _plain(rows, least, best):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i : i + 2] for p, a in candidates.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * f[p[i : i + 2]]}
        scored = []
        for p, a in candidates.items():
            if p not in hidden:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


def test_phrases_are_those_of_a_plain_count(spark, monkeypatch):
    # Small chunks and ranges, so that filters are split and merged.
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(collocations, "RANGE_PHRASES", 500)
    rng = random.Random(5)
    words = [*"the of Big OLD big house été 🙂 x\x1cy new york city".split(" "), *(f"rare{i}" for i in range(300))]
    rows = [(None, None), ("en", ""), ("de", " \t "), ("en", "." * 50)]
    for i in range(400):
        text = "".join(rng.choice(words[:12] if rng.random() < 0.9 else words) + rng.choice(["  ", " ", " ", "\t", ". ", "\n", "?!"]) for _ in range(40))
        rows.append((rng.choice(["en", "en", "de", None]), text + "New York City" * (i % 3 == 0)))
    rows += [rows[-1]] * 20
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, number int")
    found = sorted(tuple(r) for r in collocations.phrases(docs, best=60).collect())
    assert found == _plain(rows, collocations.LEAST, 60)
    assert collocations.phrases(docs.limit(0)).isEmpty()


def test_filters_lose_nothing():
    rng = np.random.default_rng(1)
    for bits in (1, 7, 20, 32):
        heads = rng.integers(0, 1 << bits, 3000, dtype=np.uint64)
        tails = rng.integers(0, 1 << (2 * bits), 3000, dtype=np.uint64)
        keys = collocations.counted(*collocations.permute(heads, tails, bits))
        read = collocations.read_filter(collocations.write_filter(*keys, bits), bits)
        assert all((a == b).all() for a, b in zip(keys, read, strict=True))
        back = collocations.permute(*read[:2], bits, back=True)
        want = Counter(zip(heads.tolist(), tails.tolist(), strict=True))
        assert dict(zip(zip(*(b.tolist() for b in back)), read[2].tolist(), strict=True)) == want
