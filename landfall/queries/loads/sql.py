"""DuckDB reference SQL for the expected load results over the input tables. Each constant is named after its query."""

from landfall.queries.streams.sql import SCANS

_CURSOR_START = "TIMESTAMP '2021-01-01'"
_WEEKLY_RUN_DATES = ("2025-03-08", "2025-03-15", "2025-03-22")
_ATTRIBUTES = "account_name, region_code, renewal_date, tier, balance, is_active, notes"
_OLDEST_SNAPSHOT = "(SELECT * FROM account_snapshots WHERE snapshot_date = (SELECT min(snapshot_date) FROM account_snapshots))"
_LATEST_SNAPSHOT = "(SELECT * FROM account_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshots))"
_SNAPSHOTS_CTE = """extracts AS (
    SELECT snapshot_date, row_number() OVER in_order AS run_no,
           lag(snapshot_date) OVER in_order AS previous_date, lead(snapshot_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM account_snapshots) WINDOW in_order AS (ORDER BY snapshot_date))"""


def _build_run_ctes(
    run_dates,
    source="shipment_revisions",
    cursor="last_updated",
    start=_CURSOR_START,
    lookback="",
) -> str:
    """Build one CTE per run, plus a final run with no cutoff. The ``bronze`` CTE holds all loaded rows."""
    ctes = [f"after_0 AS (SELECT *, 0 AS run_no FROM {source} WHERE false)"]
    for run_no, day in enumerate([*run_dates, "infinity"], 1):
        ctes.append(f"""after_{run_no} AS MATERIALIZED (
            SELECT * FROM after_{run_no - 1} UNION ALL
            SELECT *, {run_no} FROM {source}
            WHERE committed_at < TIMESTAMP '{day}'
              AND {cursor} > (SELECT coalesce(max({cursor}) {lookback}, {start}) FROM after_{run_no - 1})
              AND revision_id NOT IN (SELECT revision_id FROM after_{run_no - 1}))""")
    return (
        f"WITH {', '.join(ctes)}, bronze AS (SELECT * FROM after_{len(run_dates) + 1})"
    )


INCREMENTAL_LOAD = f"{_build_run_ctes(_WEEKLY_RUN_DATES)} SELECT * FROM bronze"

_REVISIONS_WITH_ACCOUNTS = f"""(
    SELECT r.*, account_name, tier FROM shipment_revisions r LEFT JOIN {_LATEST_SNAPSHOT} a USING (account_id)
    WHERE is_deleted IS NOT TRUE)"""

INCREMENTAL_QUERY_LOAD = f"""{_build_run_ctes(["2025-03-15"], _REVISIONS_WITH_ACCOUNTS)}
    SELECT revision_id, tracking_no, account_id, ship_date, charge, last_updated, account_name, tier, run_no
    FROM bronze"""

INCREMENTAL_ID_LOAD = f"""{_build_run_ctes(_WEEKLY_RUN_DATES, cursor="revision_id", start="0")}
    SELECT revision_id, tracking_no, ship_date, last_updated, run_no FROM bronze"""

INCREMENTAL_LOOKBACK_LOAD = f"""{_build_run_ctes(_WEEKLY_RUN_DATES, lookback="- INTERVAL 48 HOUR")}
    SELECT revision_id, tracking_no, ship_date, charge, last_updated, run_no FROM bronze"""

INCREMENTAL_UPSERT = f"""{_build_run_ctes(_WEEKLY_RUN_DATES)}
    SELECT tracking_no, revision_id, account_id, status, ship_date, charge, last_updated, run_no FROM bronze
    QUALIFY row_number() OVER (PARTITION BY tracking_no ORDER BY run_no DESC, last_updated DESC, revision_id DESC) = 1
        AND is_deleted IS NOT TRUE"""

BRONZE_DAILY_TOTALS = f"""{_build_run_ctes(["2025-03-15"])}
    SELECT ship_date, status, count(*) AS revisions, sum(charge)::DECIMAL(22,2) AS total_charge
    FROM bronze GROUP BY ALL"""

# Excludes finished_at because it is a wall-clock timestamp.
RUN_LEDGER = f"""{_build_run_ctes(["2025-03-01", *_WEEKLY_RUN_DATES, "infinity"])}
    SELECT n::INT AS run_no,
           (SELECT coalesce(max(last_updated), {_CURSOR_START}) FROM bronze b WHERE b.run_no < n) AS mark_before,
           (SELECT count(*) FROM bronze b WHERE b.run_no = n) AS rows_written,
           (SELECT coalesce(max(last_updated), {_CURSOR_START}) FROM bronze b WHERE b.run_no <= n) AS mark_after
    FROM range(1, 7) numbers(n)"""

HIGH_WATER_MARK = f"SELECT greatest(max(last_updated), {_CURSOR_START}) AS mark FROM shipment_revisions"

CURSOR_FILTER = f"""
    SELECT * FROM shipment_revisions WHERE last_updated > (
        SELECT coalesce(max(last_updated), {_CURSOR_START}) FROM shipment_revisions WHERE committed_at < '2025-03-15')"""

INCREMENTAL_MISSED_ROWS = f"""{_build_run_ctes(_WEEKLY_RUN_DATES)},
    missed AS (
        SELECT *, CASE WHEN committed_at < '2025-03-08' THEN 1 WHEN committed_at < '2025-03-15' THEN 2
                       WHEN committed_at < '2025-03-22' THEN 3 ELSE 4 END AS first_run
        FROM shipment_revisions ANTI JOIN bronze USING (revision_id)),
    marked AS (
        SELECT *, (SELECT coalesce(max(b.last_updated), {_CURSOR_START}) FROM bronze b WHERE run_no < first_run) AS mark
        FROM missed)
    SELECT revision_id, tracking_no, last_updated, first_run, mark,
           CASE WHEN last_updated IS NULL THEN 'null_cursor' WHEN last_updated <= {_CURSOR_START} THEN 'before_start'
                WHEN last_updated = mark THEN 'tie' ELSE 'late' END AS reason
    FROM marked"""


def _build_lookback_query(hours: int) -> str:
    lookback = f"- INTERVAL {hours} HOUR"
    fetched_by_run = (
        f"""(SELECT count(*) FROM shipment_revisions WHERE committed_at < TIMESTAMP '{day}'
             AND last_updated > (SELECT coalesce(max(last_updated) {lookback}, {_CURSOR_START}) FROM after_{prev_run_no}))"""
        for prev_run_no, day in enumerate([*_WEEKLY_RUN_DATES, "infinity"])
    )
    return f"""({_build_run_ctes(_WEEKLY_RUN_DATES, lookback=lookback)}
        SELECT {hours} AS lookback_hours, count(*) AS landed_rows,
               (SELECT count(*) FROM shipment_revisions) - count(*) AS missed_rows,
               {" + ".join(fetched_by_run)} AS fetched_rows
        FROM bronze)"""


LOOKBACK_TRADEOFF = " UNION ALL ".join(
    map(_build_lookback_query, [0, 1, 6, 24, 48, 96, 168])
)

PARTITION_BACKFILL = """
    SELECT revision_id, tracking_no, ship_date, charge, is_deleted, 1 AS load_no FROM shipment_revisions
    WHERE committed_at < '2025-03-15' AND (ship_date BETWEEN '2025-03-10' AND '2025-03-16') IS NOT TRUE
    UNION ALL
    SELECT revision_id, tracking_no, ship_date, charge, is_deleted, 2 FROM shipment_revisions
    WHERE ship_date BETWEEN '2025-03-10' AND '2025-03-16' AND is_deleted IS NOT TRUE"""

LOAD_WITH_QUARANTINE = """
    SELECT revision_id, tracking_no, if(faults IS NULL, 'bronze', 'quarantine') AS destination, faults
    FROM (
        SELECT *, nullif(concat_ws(',',
            CASE WHEN last_updated IS NULL THEN 'no_cursor' END,
            CASE WHEN ship_date IS NULL THEN 'no_partition' END,
            CASE WHEN charge < 0 THEN 'negative_charge' END,
            CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account_snapshots)
                 THEN 'unknown_account' END), '') AS faults
        FROM shipment_revisions)"""

SNAPSHOT_LOAD = f"""
    SELECT * REPLACE (nullif(region_code, '') AS region_code), snapshot_date::TIMESTAMP AS Ingested_At FROM {_LATEST_SNAPSHOT}"""

SNAPSHOT_APPEND_LOAD = f"""
    WITH {_SNAPSHOTS_CTE},
    runs AS (
        SELECT snapshot_date, run_no::INT AS run_no, snapshot_date::TIMESTAMP AS Ingested_At FROM extracts UNION ALL
        SELECT snapshot_date, run_no::INT + 1, snapshot_date + INTERVAL 1 HOUR FROM extracts WHERE next_date IS NULL)
    SELECT * REPLACE (nullif(region_code, '') AS region_code) FROM account_snapshots JOIN runs USING (snapshot_date)"""

SNAPSHOT_QUERY_LOAD = """
    SELECT ship_date, account_id, count(*) AS revisions, count(DISTINCT tracking_no) AS parcels,
           sum(charge)::DECIMAL(22,2) AS total_charge, max(last_updated) AS last_change
    FROM shipment_revisions GROUP BY ALL"""

WRITE_FORMAT = "SELECT unnest(['parquet', 'orc', 'json']) AS file_format, * FROM shipment_revisions"

WRITE_IF_ABSENT = f"SELECT 'ignore' AS write_mode, * FROM {_OLDEST_SNAPSHOT} UNION ALL SELECT 'errorifexists', * FROM {_LATEST_SNAPSHOT}"

WRITE_APPEND = (
    "SELECT * FROM account_snapshots UNION ALL SELECT * FROM account_snapshots"
)

WRITE_OVERWRITE = f"SELECT * FROM {_LATEST_SNAPSHOT}"

WRITE_PARTITIONED = """
    SELECT 'ship_date=' || coalesce(ship_date::VARCHAR, '__HIVE_DEFAULT_PARTITION__') AS folder, ship_date,
           count(*) AS revisions
    FROM shipment_revisions GROUP BY ALL"""

BRONZE_SCAN = "SELECT * FROM shipment_revisions"

REGISTER_TABLE = "SELECT * FROM account_snapshots"

# Excludes Ingested_At because it is a wall-clock timestamp.
STAMPED_ACCOUNTS = "SELECT * FROM account_snapshots"

REGISTER_AND_TAG_TABLE = """
    SELECT unnest(['owner', 'stage', 'note', 'row_count', 'newest']) AS tag_key,
           unnest(['ingest', 'bronze', 'o''k', count(*)::VARCHAR, coalesce(max(snapshot_date)::VARCHAR, '')])
               AS tag_value
    FROM account_snapshots"""

SET_TABLE_TAGS = """
    SELECT 'nulls.' || name AS tag_key, value::VARCHAR AS tag_value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM account_snapshots) ON COLUMNS(*))
    UNION ALL VALUES ('owner', 'ingest'), ('stage', 'raw')"""

CREATE_WITH_PROPERTIES = """
    SELECT unnest(['owner', 'first_load_rows']) AS tag_key, unnest(['ingest', count(*)::VARCHAR]) AS tag_value,
           true AS change_feed
    FROM shipment_revisions"""

SNAPSHOT_EXPIRY = f"""
    WITH {_SNAPSHOTS_CTE},
    verdicts AS (
        SELECT 'hours' AS policy, snapshot_date,
               coalesce(next_date + INTERVAL 3 HOUR < max(snapshot_date) OVER () + INTERVAL 2 HOUR, false) AS expired
        FROM extracts UNION ALL
        SELECT 'versions', snapshot_date, run_no <= max(run_no) OVER () - 3 FROM extracts)
    SELECT policy, snapshot_date, count(*) AS rows_written, expired, count(*) FILTER (NOT expired) AS rows_left
    FROM verdicts JOIN account_snapshots USING (snapshot_date) GROUP BY policy, snapshot_date, expired"""

RUN_CONFIGURED_JOBS = f"""
    WITH jobs(job_name, outcome, first_rows, writes_again, keeps_both) AS (
        SELECT 'shipments', 'succeeded', count(*), false, false FROM shipment_revisions WHERE last_updated > {_CURSOR_START}
        UNION ALL SELECT 'accounts', 'succeeded', count(*), true, false FROM {_LATEST_SNAPSHOT}
        UNION ALL SELECT 'accounts_history', 'succeeded', count(*), true, true FROM {_LATEST_SNAPSHOT}
        UNION ALL SELECT 'scans', 'succeeded', count(*), false, false FROM topic_records WHERE topic = 'parcel-scans'
        UNION ALL SELECT 'broken', 'rejected', 0, false, false)
    SELECT job_name, 1 AS pass_no, outcome, first_rows AS rows_written, first_rows AS table_rows FROM jobs UNION ALL
    SELECT job_name, 2, outcome, if(writes_again, first_rows, 0), first_rows * if(keeps_both, 2, 1) FROM jobs"""

CHANGE_FEED = f"""
    WITH {_SNAPSHOTS_CTE},
    states AS (SELECT account_id, snapshot_date, struct_pack({_ATTRIBUTES}) AS state FROM account_snapshots),
    newer AS (SELECT account_id, run_no, state AS new_state FROM states JOIN extracts USING (snapshot_date)),
    older AS (
        SELECT account_id, run_no, state AS old_state FROM states s JOIN extracts ON s.snapshot_date = previous_date),
    pairs AS (
        SELECT * FROM newer FULL JOIN older USING (account_id, run_no) WHERE new_state IS DISTINCT FROM old_state),
    changes AS (
        SELECT account_id, run_no, if(old_state IS NULL, 'insert', 'update_postimage') AS change_type,
               new_state AS state
        FROM pairs WHERE new_state IS NOT NULL UNION ALL
        SELECT account_id, run_no, if(new_state IS NULL, 'delete', 'update_preimage'), old_state
        FROM pairs WHERE old_state IS NOT NULL)
    SELECT account_id, run_no - 1 AS commit_version, snapshot_date AS commit_date, change_type, state.*
    FROM changes JOIN extracts USING (run_no)"""

CHANGE_FEED_REPLAY = f"""
    SELECT account_id, {_ATTRIBUTES}, changed_on
    FROM {_LATEST_SNAPSHOT} JOIN (SELECT account_id, max(commit_date) AS changed_on FROM ({CHANGE_FEED}) GROUP BY ALL)
    USING (account_id)"""

SNAPSHOT_HISTORY = f"""
    SELECT account_id, commit_date AS valid_from,
           lead(commit_date) OVER (PARTITION BY account_id ORDER BY commit_date) AS valid_to,
           valid_to IS NULL AS is_current, {_ATTRIBUTES}
    FROM ({CHANGE_FEED}) WHERE change_type != 'update_preimage' QUALIFY change_type != 'delete'"""

SNAPSHOT_AS_OF_LOOKUP = f"""
    WITH {_SNAPSHOTS_CTE},
    revisions AS (
        SELECT revision_id, account_id,
               (SELECT max(snapshot_date) FROM extracts WHERE snapshot_date <= last_updated::DATE) AS snapshot_date
        FROM shipment_revisions)
    SELECT r.*, a.account_id IS NOT NULL AS account_found, tier, balance, is_active
    FROM revisions r LEFT JOIN account_snapshots a USING (account_id, snapshot_date)"""

SOURCE_BRONZE_RECONCILIATION = f"""
    WITH {_SNAPSHOTS_CTE},
    states AS (
        SELECT snapshot_date, struct_pack(renewal_date, region_code, account_id) AS place,
               struct_pack(account_name, tier, balance, is_active, notes) AS state
        FROM account_snapshots),
    source AS (SELECT * FROM states WHERE snapshot_date = (SELECT max(snapshot_date) FROM extracts)),
    bronze AS (SELECT * FROM states WHERE snapshot_date = (SELECT max(previous_date) FROM extracts))
    SELECT *, missing + extra + differing = 0 AS in_sync FROM (
        SELECT coalesce(s.place, b.place).renewal_date AS renewal_date,
               coalesce(s.place, b.place).region_code AS region_code,
               count(s.place) AS source_rows, count(b.place) AS bronze_rows,
               count(*) FILTER (b.place IS NULL) AS missing, count(*) FILTER (s.place IS NULL) AS extra,
               count(s.place) FILTER (b.place IS NOT NULL AND s.state IS DISTINCT FROM b.state) AS differing
        FROM source s FULL JOIN bronze b ON s.place IS NOT DISTINCT FROM b.place GROUP BY ALL)"""


def _build_state_run_cte(run_no: int, day: str, watermark: str) -> str:
    return f"""run_{run_no} AS (
        SELECT *, {run_no} AS run_no, ({watermark})::TIMESTAMP AS mark_used FROM shipment_revisions
        WHERE committed_at < TIMESTAMP '{day}' AND (mark_used IS NULL OR last_updated > mark_used))"""


STATE_TABLE_LOAD = f"""
    WITH {_build_state_run_cte(1, "2025-03-08", "NULL")},
    {_build_state_run_cte(2, "2025-03-15", "SELECT max(last_updated) FROM run_1")},
    {_build_state_run_cte(3, "2025-03-22", "'2025-03-10'")},
    {_build_state_run_cte(4, "infinity", "SELECT coalesce(max(last_updated), '2025-03-10') FROM run_3")}
    SELECT revision_id, run_no, tracking_no, ship_date, charge, last_updated, mark_used
    FROM (FROM run_1 UNION ALL FROM run_2 UNION ALL FROM run_3 UNION ALL FROM run_4)"""

ACCOUNT_ERASURE = f"""
    WITH closed AS (SELECT account_id FROM account_snapshots EXCEPT SELECT account_id FROM {_LATEST_SNAPSHOT}),
    parcels AS (SELECT tracking_no FROM shipment_revisions SEMI JOIN closed USING (account_id)),
    landed(table_name, partition_date, erased) AS (
        SELECT 'accounts', snapshot_date, account_id IN (FROM closed) FROM account_snapshots
        UNION ALL
        SELECT 'shipments', ship_date, tracking_no IN (FROM parcels) FROM shipment_revisions
        UNION ALL
        SELECT 'scans', msg_ts::DATE, json_type(doc, 'tracking_no') = 'VARCHAR' AND tracking_no IN (FROM parcels)
        FROM {SCANS})
    SELECT table_name, partition_date, count(*) FILTER (erased) AS rows_erased,
           count(*) FILTER (erased IS NOT TRUE) AS rows_left
    FROM landed GROUP BY ALL"""
