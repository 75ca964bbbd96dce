"""Reference SQL (DuckDB dialect) stating what the change-feed jobs compute.

The tests register ``catalog_rows`` and ``catalog_changes`` as views, run these queries and
compare with the Spark jobs. The rules are restated plainly: a row-number pick of the
newest change per title, and a correlated search for newer changes that arrived earlier.
"""

from __future__ import annotations

from starcatalog.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")
_OP = f"CASE WHEN lower(trim(op, '{_WS}')) IN ('upsert', 'delete') THEN lower(trim(op, '{_WS}')) ELSE 'other' END"
_VALUES = 'type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description'


def upsert_sql(changed_until: str | None = None) -> str:
    """Kept titles with the newest change per title applied; optionally only the changes
    made at or before ``changed_until`` (an ISO timestamp in UTC)."""
    cutoff = "" if changed_until is None else f"WHERE changed_at <= TIMESTAMPTZ '{changed_until}'"
    return f"""
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY row_pos) AS rn FROM catalog_rows
  ) WHERE rn = 1
),
chg AS (
  SELECT DISTINCT change_id, show_id, {_OP} AS op, changed_at, {_VALUES} FROM catalog_changes {cutoff}
),
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM chg WHERE op IN ('upsert', 'delete')
  ) WHERE rn = 1
)
SELECT show_id, {_VALUES}, CAST(NULL AS BIGINT) AS last_change_id FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.show_id = k.show_id)
UNION ALL
SELECT show_id, {_VALUES}, CAST(change_id AS BIGINT) AS last_change_id FROM win WHERE op = 'upsert'
"""


CHANGE_FEED_AUDIT_SQL = f"""
WITH d AS (
  SELECT change_id, min(show_id) AS show_id, min(changed_at) AS changed_at, min({_OP}) AS op,
         min(arrived_at) AS arrival, count(*) AS copies
  FROM catalog_changes GROUP BY change_id
),
l AS (
  SELECT d.*, EXISTS (
    SELECT 1 FROM d d2 WHERE d2.show_id = d.show_id AND d2.arrival < d.arrival
      AND (d2.changed_at > d.changed_at OR (d2.changed_at = d.changed_at AND d2.change_id > d.change_id))
  ) AS late FROM d
)
SELECT op, CAST(deliveries AS BIGINT) AS deliveries, CAST(changes AS BIGINT) AS changes,
       CAST(redelivered AS BIGINT) AS redelivered, CAST(late AS BIGINT) AS late
FROM (SELECT {_OP} AS op, count(*) AS deliveries FROM catalog_changes GROUP BY 1)
JOIN (SELECT op, count(*) AS changes, count_if(copies > 1) AS redelivered, count_if(late) AS late FROM l GROUP BY op)
USING (op)
"""

# The catalog at the start of each month, compared with the start of the next.
GENRE_TURNOVER_SQL = f"""
WITH kept AS (
  SELECT show_id, listed_in FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY row_pos) AS rn FROM catalog_rows
  ) WHERE rn = 1
),
starts AS (
  SELECT unnest(generate_series(date_trunc('month', min(changed_at AT TIME ZONE 'UTC')),
                                date_trunc('month', max(changed_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m
  FROM catalog_changes
),
win AS (
  SELECT m, show_id, {_OP} AS op, listed_in FROM starts JOIN catalog_changes ON changed_at AT TIME ZONE 'UTC' < m
  WHERE {_OP} <> 'other'
  QUALIFY row_number() OVER (PARTITION BY m, show_id ORDER BY changed_at DESC, change_id DESC) = 1
),
titles AS (
  SELECT m, show_id, listed_in FROM starts, kept k
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.m = starts.m AND w.show_id = k.show_id)
  UNION ALL
  SELECT m, show_id, listed_in FROM win WHERE op = 'upsert'
),
members AS (
  SELECT DISTINCT m, coalesce(show_id, '(no key)') AS show_id, trim(unnest(string_split(trim(listed_in, '{_WS}'), ', ')), '{_WS}') AS genero
  FROM titles WHERE listed_in IS NOT NULL
),
pairs AS (
  SELECT coalesce(a.m, b.m - INTERVAL 1 MONTH) AS m, coalesce(a.genero, b.genero) AS genero,
         a.m IS NOT NULL AS before, b.m IS NOT NULL AS after
  FROM members a FULL JOIN members b ON b.m = a.m + INTERVAL 1 MONTH AND b.show_id = a.show_id AND b.genero = a.genero
)
SELECT CAST(m AS DATE) AS mes, genero, count_if(before) AS n_start, count_if(after AND NOT before) AS n_entered,
       count_if(before AND NOT after) AS n_left, count_if(after) AS n_end
FROM pairs WHERE m >= (SELECT min(m) FROM starts) AND m < (SELECT max(m) FROM starts)
GROUP BY m, genero HAVING n_entered + n_left > 0
"""


def version_diff_sql(old: str, new: str) -> str:
    """Titles that differ between two versions, each given as a query."""
    columns = _VALUES.replace('"', "").split(", ")
    names = ", ".join(f"""CASE WHEN o."{c}" IS DISTINCT FROM n."{c}" THEN '{c}' END""" for c in columns)
    values = ", ".join(f'n."{c}"' for c in columns)
    return f"""
WITH o AS (SELECT *, true AS there FROM ({old})), n AS (SELECT *, true AS there FROM ({new})),
d AS (
  SELECT coalesce(n.show_id, o.show_id) AS show_id,
         CASE WHEN o.there IS NULL THEN 'added' WHEN n.there IS NULL THEN 'removed' ELSE 'edited' END AS op,
         list_filter([{names}], lambda c: c IS NOT NULL) AS differing, {values}
  FROM o FULL JOIN n ON o.show_id IS NOT DISTINCT FROM n.show_id
)
SELECT show_id, op, CASE WHEN op = 'edited' THEN differing ELSE [] END AS changed_columns, {_VALUES}
FROM d WHERE op <> 'edited' OR len(differing) > 0
"""
