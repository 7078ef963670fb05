"""Source mixes against their targets, worked out by plain loops."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snapdiff.llm import mixing


def _targets(sizes, most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    done = {}
    while True:
        left = sum(sizes.values()) - sum(done.values())
        open_ = [s for s in names if s not in done]
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return done | share
        done |= {s: most * sizes[s] for s in over}


def test_mixes_reach_their_targets_with_whole_copies(spark):
    rng = random.Random(4)
    # A large source, small ones that reach the limit, one without a name, one without words; repeated rows.
    rows = [(i, "a", rng.randrange(1, 400), 1.0) for i in range(300)]
    rows += [(i, s, rng.randrange(0, 90), rng.choice([0.5, 1.0, 2.0])) for i in range(60) for s in ("b", None, "é")]
    rows += [(9, "b", 50, 1.0)] * 5 + [(None, "c", 20_000, 1.0), (7, "none", 0, 1.0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, base double")
    plan = mixing.plan_mix(sized).toPandas()
    assert len(plan) == len(rows) and plan["copies"].between(0, 3).all()
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in {r[1] for r in rows}}
    for source, target in _targets(sizes).items():
        of = plan[plan["source"].isna() if source is None else plan["source"] == source]
        assert abs(of["target"] - target).max() < 1e-6
        taken = (of["copies"] * of["size"]).sum()
        # One text of 20,000 words can only be taken whole.
        assert abs(taken - target) <= (10_000 if source == "c" else 5)
        # Documents of a higher base rate have higher rates, up to the limit.
        assert (of.groupby("base")["rate"].nunique() == 1).all() and of.sort_values("base")["rate"].is_monotonic_increasing
    again = mixing.plan_mix(sized.repartition(5)).toPandas()
    order = ["doc_id", "source", "size", "base", "copies"]
    assert again[order].sort_values(order).values.tolist().__repr__() == plan[order].sort_values(order).values.tolist().__repr__()


def test_mixed_corpus_repeats_whole_rows(spark):
    docs = spark.createDataFrame(
        [(i, "one two  three\n" * (i % 5), "ab"[i % 7 == 0], i) for i in range(70)] + [(1, None, None, 0)],
        "doc_id long, text string, source string, row int",
    )
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.crossJoin(spark.range(3)).drop("id")).isEmpty()
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] > 350
    assert mixing.mix(docs.limit(0)).isEmpty()
