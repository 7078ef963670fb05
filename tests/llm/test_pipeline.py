"""The corpus pipeline's stages, one after the other, on documents with known faults."""

from __future__ import annotations

import random

import corpus_pipeline

TEXT = "doc_id long, text string, lines_gone int, n_chars long"


def _lines(rng, n):
    return [" ".join("".join(rng.choice("aeioubdfgklmnprst") for _ in range(6)) for _ in range(12)) + "." for _ in range(n)]


def test_stages_leave_no_scraps_of_near_copies(spark, scratch):
    rng = random.Random(6)
    rows = []
    for i in range(25):
        lines = _lines(rng, 10)
        copy = [*lines[:4], *_lines(rng, 1), *lines[5:]]
        rows += [(i, "\n".join(lines)), (100 + i, "\n".join(copy))]
    item = " ".join(_lines(rng, 3))
    rows += [(200, None), (201, ""), (202, "Short."), (203, f"{_lines(rng, 1)[0]} {item} {_lines(rng, 1)[0]}")]
    docs = spark.createDataFrame([(i, t, 1, len(t or "")) for i, t in rows], TEXT)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in found) == [*range(25), 200, 201, 202]
    given = dict(rows)
    assert all(r["text"] == given[r["doc_id"]] and r["lines_gone"] == 1 for r in found)
    assert all((r["n_tokens"] > 0) == bool(r["text"]) for r in found)


def test_stages_take_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], TEXT)
    for name, schema in (("documents", TEXT), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).isEmpty()
