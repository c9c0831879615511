"""Expected results of the streams, as DuckDB SQL over the input tables. Each constant is named after its query."""


def integer_field(path: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that extracts a field of ``doc``, yielding null unless it is an integer literal in the type's range."""
    return f"CASE WHEN json_type(doc, '$.{path}') LIKE '%BIGINT' THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"


# All records of the scans topic. doc and the fields extracted from it are null unless the value is one JSON object.
SCANS = rf"""(
    SELECT *, {integer_field("scan_id")} AS scan_id, doc ->> '$.tracking_no' AS tracking_no,
           doc ->> '$.scan_type' AS scan_type,
           CASE WHEN regexp_full_match(doc ->> '$.scanned_at', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?')
                THEN try_cast(doc ->> '$.scanned_at' AS TIMESTAMP) END AS scanned_at,
           {integer_field("weight_g")} AS weight_g,
           CASE WHEN json_type(doc, '$.place') = 'OBJECT'
                THEN struct_pack(depot := doc ->> '$.place.depot', dock := {integer_field("place.dock", "INT")})
           END AS place,
           CASE WHEN json_type(doc, '$.flags') = 'ARRAY' THEN doc ->> '$.flags[*]' END AS flags,
           doc ->> '$.note' AS note
    FROM (
        SELECT *, try(decode(msg_value)) AS message,
               CASE WHEN try(json_type(message)) = 'OBJECT' THEN message END AS doc
        FROM topic_records WHERE topic = 'parcel-scans'))"""

_FIELDS = [
    "scan_id",
    "tracking_no",
    "scan_type",
    "scanned_at",
    "weight_g",
    "place",
    "flags",
    "note",
]


def _type_mismatch_predicate(name: str) -> str:
    return f"({name} IS NULL AND json_type(doc, '$.{name}') != 'NULL')"


STREAM_INGEST = """
    SELECT job_name, 'succeeded' AS outcome, count(msg_offset) AS rows_written, count(msg_offset) AS table_rows
    FROM (VALUES ('scans', 'parcel-scans'), ('sensor_readings', 'parcel-sensors'), ('gateway_logs', 'gateway-logs'))
        AS jobs(job_name, topic)
    LEFT JOIN topic_records USING (topic) GROUP BY job_name"""

# Excludes Ingested_At, which depends on wall-clock time.
STREAM_INGEST_JSON = f"SELECT {', '.join(_FIELDS)} FROM {SCANS}"

FLATTENED_SCANS = f"SELECT msg_partition, msg_offset, {', '.join(_FIELDS)} FROM {SCANS}"

_TYPE_MISMATCH_EXPRS = ", ".join(
    f"CASE WHEN {_type_mismatch_predicate(name)} THEN '{name}' END" for name in _FIELDS
)

SCAN_DECODING_OUTCOMES = f"""
    SELECT msg_partition, msg_offset, doc IS NOT NULL AS is_object,
           CASE WHEN is_object THEN concat_ws(',', {_TYPE_MISMATCH_EXPRS}) END AS wrongly_typed, scan_id
    FROM {SCANS}"""

STREAM_TRIGGER = f"SELECT msg_partition, msg_offset, scan_id, tracking_no, scan_type, scanned_at, weight_g FROM {SCANS}"

MESSAGE_STREAM_SOURCE = "SELECT * FROM topic_records"

STREAM_CHECKPOINT_RESUME = """
    SELECT unnest([1, 2]) AS run_no, unnest([count(*), 0]) AS rows_written
    FROM topic_records WHERE topic IN ('parcel-scans', 'gateway-logs')"""

STREAM_START_OFFSETS = f"""
    SELECT msg_partition, msg_offset, msg_ts,
           min(msg_offset) FILTER (msg_ts >= '2025-03-15') OVER (PARTITION BY msg_partition) AS start_offset, scan_id
    FROM {SCANS} QUALIFY msg_offset >= start_offset"""


def _build_routing_query(*checked_fields: str) -> str:
    return f"""
    SELECT msg_partition, msg_offset, if(reason IS NULL, 'bronze', 'dead_letter') AS destination, reason,
           if(reason IS NULL, scan_id, NULL) AS scan_id
    FROM (
        SELECT *, CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
                       WHEN doc IS NULL THEN 'malformed'
                       WHEN {" OR ".join(map(_type_mismatch_predicate, checked_fields))} THEN 'wrong_type'
                       WHEN scan_id IS NULL THEN 'no_id' END AS reason
        FROM {SCANS})"""


STREAM_DEAD_LETTERS = _build_routing_query("scan_id", "weight_g", "scanned_at")

DEAD_LETTER_REPLAY = _build_routing_query("scan_id", "scanned_at")

STREAM_DEDUP = f"""
    SELECT DISTINCT ON (msg_key, msg_value) scan_id, tracking_no, scan_type, scanned_at, weight_g
    FROM {SCANS} WHERE doc IS NOT NULL"""

STREAM_UPSERT_LATEST = f"""
    SELECT tracking_no, scan_id, scan_type, scanned_at, msg_partition, msg_offset
    FROM {SCANS} WHERE tracking_no IS NOT NULL AND scanned_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tracking_no ORDER BY scanned_at DESC, msg_partition DESC, msg_offset DESC) = 1"""

STREAM_WINDOW_COUNTS = f"""
    SELECT date_trunc('hour', scanned_at) AS window_start, scan_type, count(*) AS scans,
           count(*) FILTER (msg_ts > scanned_at + INTERVAL 1 HOUR) AS late_scans
    FROM {SCANS} WHERE scanned_at IS NOT NULL GROUP BY ALL"""

STREAM_ENRICH = f"""
    WITH parcels AS (
        SELECT tracking_no, revision_id, account_id, status FROM shipment_revisions
        QUALIFY row_number() OVER (PARTITION BY tracking_no ORDER BY last_updated DESC NULLS LAST, revision_id DESC) = 1
            AND is_deleted IS NOT TRUE)
    SELECT msg_partition, msg_offset, scan_id, tracking_no, revision_id, account_id, status
    FROM {SCANS} LEFT JOIN parcels USING (tracking_no) WHERE doc IS NOT NULL"""

STREAM_PRODUCER_SESSIONS = """
    WITH times AS (
        SELECT msg_key, msg_ts, count(*) AS copies FROM topic_records WHERE msg_key IS NOT NULL GROUP BY ALL),
    breaks AS (
        SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY msg_key ORDER BY msg_ts) + INTERVAL 30 MINUTE AS is_break
        FROM times),
    numbered AS (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY msg_key ORDER BY msg_ts) AS n FROM breaks)
    SELECT hex(msg_key) AS key_hex, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, sum(copies)::BIGINT AS records
    FROM numbered GROUP BY msg_key, n"""
