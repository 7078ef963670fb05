"""Physical plans: built-in operators only, narrow scans, pushed filters."""

from __future__ import annotations

from snapdiff.sources.tables import history_in
from snapdiff.operators import catalog, changes, manifest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_functions_in_the_core_plans(spark, data_root):
    h = history_in(spark, f"{data_root}/sf0.001")
    plans = [
        changes.daily_changes(h),
        changes.weekly_changes(changes.daily_changes(h)),
        catalog.entity_catalog(h),
        manifest.pending_images(spark.read.parquet(f"{data_root}/sf0.001/image_manifest.parquet"), h),
    ]
    for df in plans:
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_daily_feed_reads_two_columns_with_the_cutoff_pushed(spark, data_root):
    h = history_in(spark, f"{data_root}/sf0.001")
    text = _plan(changes.daily_changes(h))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "dataset_history" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1].split(">")[0]
        assert set(schema.removeprefix("struct<").split(",")) <= {"id:string", "sg_image_created:timestamp_ntz"}
        assert "GreaterThan(sg_image_created" in line


def test_catalog_reads_the_payload_only_for_last_rows(spark, data_root):
    h = history_in(spark, f"{data_root}/sf0.001")
    text = _plan(catalog.entity_catalog(h))
    payload_scans = [
        line for line in text.splitlines() if "FileScan parquet" in line and "description" in line
    ]
    # Every scan that reads the payload filters on the snapshot time in the scan itself.
    assert payload_scans
    assert all("sg_image_created" in line.split("PushedFilters: ")[1] for line in payload_scans)


def test_catalog_prunes_day_partitions_of_a_stored_history(spark, data_root, scratch):
    from snapdiff.sources.history_table import write_history
    from snapdiff.sources.tables import read_history

    path = f"{scratch}/history"
    write_history(history_in(spark, f"{data_root}/sf0.001"), path, cluster=True)
    out = catalog.entity_catalog(read_history(spark, path))
    out.write.format("noop").mode("overwrite").save()
    payload_scans = [
        line for line in _plan(out).splitlines() if "FileScan parquet" in line and "description" in line
    ]
    filters = [line.split("PartitionFilters: ")[1].split("], ")[0] for line in payload_scans]
    assert any("sg_image_day" in f and "=" in f and "dynamicpruning" not in f for f in filters)
    assert any("dynamicpruningexpression" in f for f in filters)
