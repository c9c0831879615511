"""Expected results of the exact audits, as DuckDB SQL over the input tables. Each constant is named after its query."""

from landfall.queries.streams.sql import SCANS

OFFSET_GAP_AUDIT = """
    WITH offsets AS (
        SELECT topic, msg_partition, msg_offset, count(*) AS copies,
               coalesce(msg_offset - lag(msg_offset) OVER (
                   PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1, 0)
                   AS gap
        FROM topic_records GROUP BY topic, msg_partition, msg_offset)
    SELECT topic, msg_partition, count(*) AS records, sum(copies - 1)::BIGINT AS repeats,
           min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset, count(*) FILTER (gap > 0) AS gaps,
           sum(gap)::BIGINT AS missing_offsets, max(gap) AS widest_gap
    FROM offsets GROUP BY ALL"""

LATE_RECORD_AUDIT = """
    WITH records AS (
        SELECT topic, msg_ts::DATE AS msg_date,
               epoch_us(max(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)) - epoch_us(msg_ts)
                   AS lateness
        FROM (SELECT DISTINCT * FROM topic_records))
    SELECT topic, msg_date, count(*) AS records, count(*) FILTER (lateness > 0) AS out_of_order,
           count(*) FILTER (lateness > 30000000) AS over_30_seconds,
           count(*) FILTER (lateness > 3600000000) AS over_1_hour, max(lateness) AS max_lateness_us
    FROM records GROUP BY ALL"""

PAYLOAD_SCHEMA_DRIFT = f"""
    SELECT key AS field_name,
           CASE type WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
                     WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_kind,
           count(*) AS records, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
           key IN ('scan_id', 'tracking_no', 'scan_type', 'scanned_at', 'weight_g', 'place', 'flags', 'note')
               AS declared
    FROM {SCANS} scans, json_each(scans.doc) GROUP BY ALL"""
