"""DuckDB reference SQL for the expected reports over the input tables. Each constant is named after its query."""

_VERSIONS_CTE = "versions AS (SELECT * FROM load_runs WHERE outcome = 'succeeded' AND finished_at IS NOT NULL)"

JOB_SPEC_VALIDATION = """
    WITH specs AS (
        SELECT *, count(*) OVER (PARTITION BY target_path) AS targets,
               count(*) OVER (PARTITION BY checkpoint_path) AS checkpoints
        FROM job_specs)
    SELECT * FROM (
        SELECT job_id, unnest([
            CASE WHEN (job_kind IN ('incremental', 'snapshot', 'stream')) IS NOT TRUE THEN 'bad_kind' END,
            CASE WHEN list_count([nullif(source_name, ''), nullif(query_text, ''), nullif(query_file, '')]) != 1
                 THEN 'bad_source' END,
            CASE WHEN coalesce(target_path, '') = '' THEN 'no_target' END,
            CASE WHEN (lower(write_mode) IN ('append', 'overwrite', 'ignore', 'errorifexists')) IS NOT TRUE
                 THEN 'bad_mode' END,
            CASE WHEN job_kind = 'incremental' AND (coalesce(cursor_column, '') = '' OR cursor_start IS NULL)
                 THEN 'no_cursor' END,
            CASE WHEN job_kind = 'incremental' AND lower(write_mode) = 'overwrite' THEN 'incremental_overwrite' END,
            CASE WHEN job_kind = 'stream' AND coalesce(checkpoint_path, '') = '' THEN 'no_checkpoint' END,
            CASE WHEN target_path != '' AND targets > 1 THEN 'shared_target' END,
            CASE WHEN checkpoint_path != '' AND checkpoints > 1 THEN 'shared_checkpoint' END]) AS fault
        FROM specs)
    WHERE fault IS NOT NULL"""

LEDGER_LATEST_STATE = """
    WITH runs AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY started_at, run_id) AS n FROM load_runs),
    successes AS (
        SELECT job_id, max(n) AS last_n, arg_max(run_id, n) AS last_run_id, max(started_at) AS last_success_at,
               arg_max(cursor_value, n) FILTER (cursor_value IS NOT NULL) AS saved
        FROM runs WHERE outcome = 'succeeded' GROUP BY job_id)
    SELECT job_id, last_run_id, last_success_at, coalesce(saved, cursor_start) AS fallback_cursor,
           (SELECT count(*) FROM runs r WHERE r.job_id = s.job_id AND outcome = 'failed' AND n > coalesce(last_n, 0))
               AS failures_since,
           last_success_at IS NULL OR last_success_at < '2025-03-28' AS is_stale
    FROM job_specs s LEFT JOIN successes USING (job_id)"""

OVERLAPPING_RUNS = """
    SELECT r.run_id, r.job_id, count(*) AS open_runs,
           first(e.run_id ORDER BY e.started_at, e.run_id) AS first_open_run_id, max(e.finished_at) AS open_until
    FROM load_runs r JOIN load_runs e ON e.job_id = r.job_id
    WHERE (e.started_at, e.run_id) < (r.started_at, r.run_id) AND e.finished_at > r.started_at GROUP BY ALL"""

CURSOR_REGRESSIONS = """
    SELECT run_id, job_id, cursor_value,
           max(cursor_value) OVER (
               PARTITION BY job_id ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS previous_high,
           CASE WHEN cursor_value > finished_at THEN 'future' WHEN cursor_value < previous_high THEN 'fell_back'
           END AS fault
    FROM load_runs WHERE outcome = 'succeeded' AND cursor_value IS NOT NULL QUALIFY fault IS NOT NULL"""

LOAD_VOLUME_ANOMALIES = """
    SELECT run_id, job_id, rows_written, quantile_disc(rows_written, 0.5) OVER recent AS usual_rows,
           CASE WHEN rows_written > 3 * usual_rows::HUGEINT THEN 'high'
                WHEN 3 * rows_written::HUGEINT < usual_rows THEN 'low' END AS direction
    FROM load_runs WHERE outcome = 'succeeded' AND rows_written >= 0
    WINDOW recent AS (PARTITION BY job_id ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 7 AND direction IS NOT NULL"""

RETENTION_PLAN = f"""
    WITH {_VERSIONS_CTE},
    superseded AS (
        SELECT v.job_id, v.run_id, count(*) AS later_versions,
               min(l.finished_at) FILTER (l.write_mode = 'overwrite') AS superseded_at
        FROM versions v JOIN versions l ON l.job_id = v.job_id
        WHERE (l.finished_at, l.run_id) > (v.finished_at, v.run_id) GROUP BY ALL HAVING superseded_at IS NOT NULL)
    SELECT file_path, job_id, run_id, size_bytes, superseded_at
    FROM bronze_files JOIN superseded USING (job_id, run_id) JOIN job_specs USING (job_id)
    WHERE (retain_hours > 0 OR retain_versions > 0)
      AND if(retain_hours > 0, superseded_at < TIMESTAMP '2025-03-29' - to_hours(retain_hours), true)
      AND if(retain_versions > 0, later_versions >= retain_versions, true)"""

ORPHAN_FILES = """
    SELECT file_path, f.job_id, f.run_id, size_bytes,
           CASE WHEN f.run_id IS NULL THEN 'no_run' WHEN r.run_id IS NULL THEN 'unknown_run'
                WHEN outcome = 'failed' THEN 'failed_run' END AS reason
    FROM bronze_files f LEFT JOIN load_runs r USING (job_id, run_id)
    WHERE modified_at < TIMESTAMP '2025-03-29' - INTERVAL 3 HOUR AND reason IS NOT NULL"""

SMALL_FILE_REPORT = f"""
    WITH {_VERSIONS_CTE},
    live AS (
        SELECT job_id, run_id FROM versions v WHERE NOT EXISTS (
            SELECT 1 FROM versions l
            WHERE l.job_id = v.job_id AND l.write_mode = 'overwrite'
              AND (l.finished_at, l.run_id) > (v.finished_at, v.run_id)))
    SELECT job_id, coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
           count(*) AS live_files, count(*) FILTER (size_bytes < 33554432) AS small_files,
           sum(size_bytes) FILTER (size_bytes < 33554432)::BIGINT AS small_bytes,
           greatest((small_bytes + 134217727) // 134217728, 1) AS target_files
    FROM bronze_files JOIN live USING (job_id, run_id) GROUP BY job_id, folder HAVING small_files >= 2"""

STORAGE_BY_TAG = """
    WITH tags AS (
        SELECT DISTINCT job_id, tag.* FROM (SELECT job_id, unnest(tags) AS tag FROM job_specs)
        WHERE tag.tag_key IS NOT NULL AND tag.tag_value IS NOT NULL)
    SELECT tag_key, tag_value, count(DISTINCT job_id) AS jobs, count(*) AS file_count,
           sum(size_bytes)::BIGINT AS total_bytes
    FROM bronze_files LEFT JOIN tags USING (job_id) GROUP BY ALL"""
