"""Read-only operators: DataFrames in, DataFrame out, no writes.

- ``changes``: daily feed, weekly and monthly roll-ups, change counts, snapshot-to-snapshot
  comparisons.
- ``calendar``: observed days with their neighbours, gaps between them.
- ``catalog``: the lifecycle catalog and its current and removed views.
- ``manifest``: tag resolution, daily thinning, load plans, load status.
- ``inventory``: what history holds (populations, orphans, re-tags, duplicates, verification).
- ``presence``: sightings, runs of presence, returns, availability, new entries per week.
- ``domains``: per-domain counts and feeds, approximate distinct counts.
- ``attributes``: attribute edits and renames between sightings.
- ``usage``: counters, licences and categories read from the JSON payload.
- ``ordering``: presentation order for results shown or exported in order.
"""
