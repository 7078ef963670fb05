"""Every read-only job against its DuckDB reference SQL, row for row."""

from __future__ import annotations

import collections
from pathlib import Path

import duckdb
import pytest

from snapdiff import jobs

ROOT = Path(jobs.__file__).resolve().parent
REFERENCES = {p.stem: p for d in ("operators", "plans") for p in sorted((ROOT / d).glob("*.sql"))}
TABLES = ["dataset_history", "image_manifest", "snapshot_exports"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder)
    result = duck.execute(REFERENCES[name].read_text())
    assert got.columns == [d[0] for d in result.description]
    assert _bag(got.collect()) == _bag(result.fetchall())


def _exact(duck, sql):
    return {r[0]: r[1] for r in duck.execute(sql).fetchall()}


def test_approximate_distinct_ids_within_five_percent(spark, folder, duck):
    exact = _exact(
        duck,
        "SELECT CAST(CAST(sg_image_created AS DATE) AS TIMESTAMP), count(DISTINCT id) FROM dataset_history "
        "WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00' GROUP BY 1",
    )
    got = {r["day"]: r["approx_ids"] for r in jobs.approx_distinct_ids_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approximate_domain_reach_within_five_percent(spark, folder, duck):
    exact = _exact(
        duck,
        "SELECT domain, count(DISTINCT id) FROM dataset_history "
        "WHERE sg_image_created > TIMESTAMP '2022-01-01 00:00:00' AND id IS NOT NULL GROUP BY 1",
    )
    got = {r["domain"]: r["approx_entries"] for r in jobs.approx_domain_distinct_entries(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
