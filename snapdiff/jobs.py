"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and a folder holding ``dataset_history``, ``image_manifest`` and
``snapshot_exports`` (Parquet, as ``<name>.parquet`` or ``<name>/``) and returns a DataFrame.
Jobs that store tables return what they read back. Those of the derived tables take a folder ``target``, in
which each run replaces the tables of the last one; without it, and for the others, a run writes to a new
folder under the session's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators import (
    attributes,
    calendar,
    catalog,
    changes,
    dataset_columns,
    domains,
    inventory,
    maintenance_signs,
    manifest,
    presence,
    redirects,
    retention,
    search,
    usage,
    versions,
)
from snapdiff.plans import maintenance, presence_index, refresh
from snapdiff.schema import ENTRY_SCHEMA, CATALOG_TABLE, DAILY_TABLE, MONTHLY_TABLE, WEEKLY_TABLE
from snapdiff.sources.storage import workspace
from snapdiff.sources.tables import history_in, read_exports, read_manifest, table_path
from snapdiff.sources.versions import read_table, replace_table

# The instant the catalog is rebuilt at, for the point-in-time catalog job.
AS_OF = "2022-03-01 00:00:00"
# The earliest instant the image-to-image comparison starts from.
COMPARE_FROM = "2022-02-01 00:00:00"
# How many pending snapshots the capped plan keeps.
PLAN_CAP = 3
# How far apart the days of the weekly comparison are, at least.
WEEK_DAYS = 7


# Lifecycle catalog and change feeds, stored as the derived tables are.


def entity_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the lifecycle catalog, store it as ``all_datasets`` and return the stored rows."""
    target = target or workspace(spark, "catalog")
    refresh.store_catalog(history_in(spark, folder), target)
    return refresh.load(spark, target, CATALOG_TABLE)


def daily_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the daily feed, store it as ``daily_diff`` and return the stored rows."""
    target = target or workspace(spark, "daily")
    refresh.store_feed(changes.daily_changes(history_in(spark, folder)), target, DAILY_TABLE)
    return refresh.load(spark, target, DAILY_TABLE)


def weekly_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the daily feed, roll the stored copy up per week, store and return ``weekly_diff``."""
    target = target or workspace(spark, "week")
    refresh.store_feed(changes.weekly_changes(daily_changes(spark, folder, target)), target, WEEKLY_TABLE)
    return refresh.load(spark, target, WEEKLY_TABLE)


def monthly_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the daily feed, roll the stored copy up per month, store and return ``monthly_diff``."""
    target = target or workspace(spark, "month")
    refresh.store_feed(changes.monthly_changes(daily_changes(spark, folder, target)), target, MONTHLY_TABLE)
    return refresh.load(spark, target, MONTHLY_TABLE)


def refresh_derived(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the four derived tables and report their sizes."""
    return refresh.refresh_derived(history_in(spark, folder), target or workspace(spark, "derived"))


def observation_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Observed days after the cutoff, each with the previous observed day: the axis every daily
    comparison runs on.
    """
    return calendar.observation_calendar(history_in(spark, folder))


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Observed days that follow missing days, with the gap's length, to spot scrapes that did not
    run.
    """
    return calendar.snapshot_gaps(history_in(spark, folder))


def current_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries present in the newest snapshot, with their latest name and domain and when first
    seen.
    """
    return catalog.current_entries(catalog.entity_catalog(history_in(spark, folder)))


def removed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries missing from the newest snapshot, with when and under which tag they were last seen.
    """
    return catalog.removed_entries(catalog.entity_catalog(history_in(spark, folder)))


def catalog_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog as it stood at ``AS_OF``, whatever was loaded later."""
    return catalog.entity_catalog(history_in(spark, folder), as_of=AS_OF)


def entity_catalog_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The lifecycle catalog after dropping exactly repeated history rows, so replayed loads do not
    multiply entries.
    """
    return catalog.entity_catalog_dedup(history_in(spark, folder))


def changes_between_images(spark: SparkSession, folder: str) -> DataFrame:
    """Entries added and removed between the first snapshot on or after ``COMPARE_FROM`` and the
    newest one.
    """
    return changes.changes_between_images(history_in(spark, folder), COMPARE_FROM)


def daily_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Additions and removals per observed day, counted without expanding duplicates."""
    return changes.daily_change_counts(history_in(spark, folder))


def weekly_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Net additions and removals per Monday-started week."""
    daily = changes.daily_change_multiplicities(history_in(spark, folder))
    return changes.period_change_counts(changes.weekly_changes(daily), "week")


def monthly_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Net additions and removals per calendar month."""
    daily = changes.daily_change_multiplicities(history_in(spark, folder))
    return changes.period_change_counts(changes.monthly_changes(daily), "month")


def largest_daily_removals(spark: SparkSession, folder: str) -> DataFrame:
    """The five observed days on which the most entries disappeared, to spot partial scrapes."""
    return changes.largest_daily_removals(history_in(spark, folder))


def image_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot-by-snapshot rows, additions and removals, to spot broken or partial scrapes."""
    return changes.image_change_counts(history_in(spark, folder))


# Presence and domains.


def entity_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Per entry: how many snapshot instants it appears in, first and last, and under how many
    domains.
    """
    return presence.entity_sightings(history_in(spark, folder))


def entity_presence_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per entry, the runs of consecutive observed days on which it was present."""
    return presence.presence_spans(history_in(spark, folder))


def returning_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that disappeared and came back, with how often and when they last returned."""
    return presence.returning_entities(presence.presence_spans(history_in(spark, folder)))


def new_entries_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """How many entries were first seen in each week."""
    return presence.new_entries_per_week(history_in(spark, folder))


def domain_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entries each publishing domain has on each observed day."""
    return domains.domain_daily_counts(history_in(spark, folder))


def top_domains_in_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The ten domains with the most entries in the newest snapshot."""
    return domains.top_domains_in_latest(history_in(spark, folder))


def approx_distinct_ids_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """An estimate (HyperLogLog, within a few percent) of distinct entries per observed day."""
    return domains.approx_distinct_ids_per_day(history_in(spark, folder))


def approx_domain_distinct_entries(spark: SparkSession, folder: str) -> DataFrame:
    """An estimate (HyperLogLog, within a few percent) of distinct entries per domain since the
    cutoff.
    """
    return domains.approx_domain_distinct_entries(history_in(spark, folder))


def domain_weekly_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly net additions and removals of listings (id on a domain) per publishing domain."""
    return domains.domain_weekly_changes(history_in(spark, folder))


def attribute_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Which attributes of each listing changed between consecutive sightings."""
    return attributes.attribute_change_feed(history_in(spark, folder))


def entry_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per entry: observed days present against observed days in its lifetime, and the ratio."""
    return presence.entry_availability(history_in(spark, folder))


def entry_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each state of an entry once, with the span of time over which the snapshots show it."""
    return versions.entry_versions(history_in(spark, folder))


def schema_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that published datasets gained, lost or retyped between consecutive sightings."""
    return dataset_columns.schema_change_feed(history_in(spark, folder))


def entry_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the entries first seen in each month, how many are still listed in every later month."""
    return retention.entry_retention(history_in(spark, folder))


def latest_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entries per category in the newest snapshot."""
    return usage.latest_category_mix(history_in(spark, folder))


def entry_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's name changes between consecutive sightings, with the old and new name."""
    return attributes.entry_renames(history_in(spark, folder))


def entry_usage_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and downloads each entry gained between its first and last sighting."""
    return usage.entry_usage_growth(history_in(spark, folder))


def latest_license_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entries per licence in the newest snapshot, with each licence's share."""
    return usage.latest_license_mix(history_in(spark, folder))


# Manifest and load planning.


def resolve_image_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each source snapshot's canonical tag and parsed creation time; untagged snapshots dropped."""
    return manifest.resolve_tags(read_manifest(spark, folder))


def daily_images(spark: SparkSession, folder: str) -> DataFrame:
    """The first tagged source snapshot of each calendar day: what a daily load considers."""
    return manifest.daily_images(read_manifest(spark, folder))


def dropped_images(spark: SparkSession, folder: str) -> DataFrame:
    """Source snapshots a daily load never considers, with the reason."""
    return manifest.dropped_images(read_manifest(spark, folder))


def pending_images(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load plan: daily snapshots whose tag is not in history, numbered oldest first."""
    return manifest.pending_images(read_manifest(spark, folder), history_in(spark, folder))


def pending_images_capped(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load plan cut to its ``PLAN_CAP`` oldest snapshots."""
    return manifest.pending_images(
        read_manifest(spark, folder), history_in(spark, folder), cap=PLAN_CAP
    )


def pending_images_all_times(spark: SparkSession, folder: str) -> DataFrame:
    """The load plan without daily thinning: every tagged snapshot not yet in history."""
    return manifest.pending_images(
        read_manifest(spark, folder), history_in(spark, folder), daily=False
    )


def pending_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Pending daily snapshots older than the newest loaded one: holes a load back-fills."""
    return manifest.pending_backfill(read_manifest(spark, folder), history_in(spark, folder))


def sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line about the daily load plan: available, loaded, pending, first and last pending tag.
    """
    return manifest.sync_summary(read_manifest(spark, folder), history_in(spark, folder))


def sync_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load plan with each snapshot's staged row count; writes nothing."""
    return manifest.sync_dry_run(
        read_manifest(spark, folder), history_in(spark, folder), read_exports(spark, folder)
    )


def loaded_images(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot descriptor already in history, with its row count."""
    return inventory.loaded_images(history_in(spark, folder))


def load_status(spark: SparkSession, folder: str) -> DataFrame:
    """One row: how many descriptors history holds and which is newest."""
    return manifest.load_status(history_in(spark, folder))


# History inventory and upkeep.


def image_population(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded snapshot: rows, distinct entries and rows without an id."""
    return inventory.image_population(history_in(spark, folder))


def orphan_images(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded snapshots the source manifest no longer lists."""
    return inventory.orphan_images(history_in(spark, folder), read_manifest(spark, folder))


def retagged_images(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded snapshots whose loaded tags differ from the tag the source now resolves."""
    return inventory.retagged_images(history_in(spark, folder), read_manifest(spark, folder))


def duplicate_ids_in_images(spark: SparkSession, folder: str) -> DataFrame:
    """Entry ids that occur more than once within one loaded snapshot, and under how many domains.
    """
    return inventory.duplicate_ids_in_images(history_in(spark, folder))


def days_with_several_images(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days holding more than one snapshot instant, such as late back-fills."""
    return inventory.days_with_several_images(history_in(spark, folder))


def verify_loaded_images(spark: SparkSession, folder: str) -> DataFrame:
    """Whether snapshots both staged and loaded hold the same entry rows in both places."""
    return inventory.verify_loaded_images(history_in(spark, folder), read_exports(spark, folder))


def export_image(spark: SparkSession, folder: str) -> DataFrame:
    """Export the newest loaded snapshot to ``<new folder>/<hash>/`` and read it back."""
    history = history_in(spark, folder)
    image_hash = history.agg(F.max_by("sg_image_hash", "sg_image_created")).first()[0]
    if image_hash is None:
        return spark.createDataFrame([], ENTRY_SCHEMA)
    path = maintenance.export_snapshot(history, image_hash, workspace(spark, "export"))
    return maintenance.read_snapshot(spark, path)


def rewrite_history_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the history into a new folder partitioned by snapshot day and tag; read it back."""
    return maintenance.rewrite_history_partitioned(
        history_in(spark, folder), workspace(spark, "history")
    )


def overdue_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Current entries that wait for an update longer than ever before."""
    return maintenance_signs.overdue_entries(history_in(spark, folder))


def domain_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a whole domain was missing and then returned."""
    return maintenance_signs.domain_outages(history_in(spark, folder))


def entry_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Which entry took a removed one's place under a new id."""
    return redirects.entry_redirects(history_in(spark, folder))


def search_index(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Index the words of all entries ever listed, store the index as ``search_index`` and return it."""
    index = search.search_index(history_in(spark, folder))
    path = table_path(target or workspace(spark, "search"), "search_index")
    replace_table(index, path)
    return read_table(spark, path, index.schema)


def changes_over_a_week(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """What changed on each observed day against the latest one at least a week before.

    Indexes the days' entries as bitmaps first; the comparison reads only these.
    """
    target = target or workspace(spark, "presence")
    presence_index.index_days(spark, history_in(spark, folder), target)
    return presence_index.compare_days(spark, target, presence_index.days_apart(spark, target, WEEK_DAYS))


def indexed_daily_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The daily feed, found from the bitmaps of neighbouring days."""
    target = target or workspace(spark, "presence")
    presence_index.index_days(spark, history_in(spark, folder), target)
    return presence_index.compare_days(spark, target, presence_index.neighbouring_days(spark, target))
