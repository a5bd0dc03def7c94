"""Reference SQL for the ledger jobs and reports."""

_NUMERIC_JOB_ID = "CASE WHEN regexp_full_match(trim(job_id, ' '), '[0-9]{1,18}') THEN try_cast(job_id AS BIGINT) END"
_RUNS_WITH_NUMERIC_JOB_ID = (
    f"(SELECT * REPLACE ({_NUMERIC_JOB_ID} AS job_id) FROM job_run_stats)"
)
_DISTINCT_LOADS = "(SELECT DISTINCT * FROM object_run_stats)"


def _metric_sql(metric_name: str) -> str:
    value = f"operation_metrics['{metric_name}']"
    return f"CASE WHEN regexp_full_match({value}, '[0-9]{{1,18}}') THEN try_cast({value} AS BIGINT) ELSE 0 END"


SUCCESS_WATERMARKS = """
SELECT job_id, target_object,
       coalesce(max(load_timestamp) FILTER (status = 'SUCCESS'), TIMESTAMP '1900-01-01') AS watermark
FROM object_run_stats GROUP BY job_id, target_object
"""

MAPPING_WATERMARKS = """
SELECT *, coalesce((SELECT max(load_timestamp) FROM object_run_stats l WHERE l.target_object = m.target_object),
                   TIMESTAMP '1900-01-01') AS watermark
FROM (SELECT id AS mapping_id, regexp_replace(target_catalog, '^(dev|stg)_', 'prd_')
             || '.' || target_schema || '.' || target_table AS target_object FROM table_mtdt) m
"""

LATEST_COMMITS = f"""
SELECT target_object, commit_id, commit_ts, operation_name, {_metric_sql("numOutputRows")} AS rows_written
FROM commit_history QUALIFY row_number() OVER (PARTITION BY target_object ORDER BY commit_ts DESC, commit_id DESC) = 1
"""

BRONZE_COUNT_CHECKS = """
SELECT audit_id, target_object, load_timestamp, records_read, records_written,
       records_written - records_read AS difference, if(records_read = records_written, 'SUCCESS', 'FAILED') AS verdict
FROM object_run_stats WHERE lower(layer) = 'bronze' AND lower(status) = 'success'
"""

ROLLED_UP_RUNS = """
SELECT audit_id, job_id, run_id,
       CASE WHEN end_ts IS NULL THEN 'STARTED' WHEN failed_objects > 0 THEN 'FAILED' ELSE status END AS status,
       start_ts, end_ts, failed_objects
FROM (SELECT *, (SELECT count(*) FROM object_run_stats l WHERE l.audit_id = r.audit_id AND lower(l.status) = 'failed')
                AS failed_objects FROM job_run_stats r)
"""

AUDITED_LOADS = f"""
WITH commits AS (
    FROM commit_history QUALIFY row_number() OVER (PARTITION BY target_object, commit_ts ORDER BY commit_id DESC) = 1),
matched AS (
    SELECT l.*, commit_id, {_metric_sql("numOutputRows")} AS written, {_metric_sql("numActiveRows")} AS live
    FROM object_run_stats l ASOF LEFT JOIN commits c
      ON c.target_object = l.target_object AND l.load_timestamp >= c.commit_ts)
SELECT audit_id, target_object, load_timestamp, records_read, commit_id,
       if(lower(status) = 'failed', 0, written) AS audited_written,
       CASE WHEN lower(status) = 'success' AND lower(layer) IN ('bronze', 'silver')
            THEN if(records_read = if(lower(layer) = 'bronze', written, live), 'SUCCESS', 'FAILED')
            ELSE status END AS audited_status
FROM matched
"""

UNFINISHED_MAPPINGS = f"""
SELECT r.run_id, r.job_id, m.id AS mapping_id, m.target_table,
       if(bool_or(lower(l.status) = 'failed'), 'FAILED', 'NOT_RUN') AS reason
FROM (SELECT DISTINCT run_id, job_id FROM {_RUNS_WITH_NUMERIC_JOB_ID} WHERE run_id IS NOT NULL) r
JOIN table_mtdt m ON m.job_id = r.job_id AND m.active_flag
LEFT JOIN object_run_stats l ON l.run_id = r.run_id AND l.mtdt_id = m.id
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (lower(l.status) = 'success') = 0
"""

MONTHLY_JOB_SUMMARY = f"""
WITH per_run AS (
    SELECT audit_id, bool_or(lower(status) = 'failed') AS load_failed, sum(records_read) AS rows_read,
           sum(records_written) AS rows_written
    FROM {_DISTINCT_LOADS} GROUP BY audit_id)
SELECT job_id, date_trunc('month', start_ts)::DATE AS run_month, min(job_name) AS job_name, count(*) AS runs,
       count(*) FILTER (lower(status) = 'failed' OR load_failed) AS failed_runs,
       count(*) FILTER (end_ts IS NULL) AS unfinished_runs,
       coalesce(sum(rows_read), 0)::BIGINT AS records_read, coalesce(sum(rows_written), 0)::BIGINT AS records_written,
       sum(epoch_us(end_ts) - epoch_us(start_ts)) FILTER (end_ts >= start_ts) / 1e6
           / count(*) FILTER (end_ts >= start_ts) AS mean_seconds
FROM {_RUNS_WITH_NUMERIC_JOB_ID} LEFT JOIN per_run USING (audit_id)
LEFT JOIN (SELECT job_id, min(job_name) AS job_name FROM job_mtdt GROUP BY job_id) USING (job_id)
GROUP BY 1, 2
"""

TARGET_FRESHNESS = f"""
WITH known AS (
    SELECT *, max(load_timestamp) FILTER (lower(status) = 'success') OVER (PARTITION BY mtdt_id) AS succeeded_at
    FROM {_DISTINCT_LOADS} WHERE load_timestamp <= '2025-01-01')
SELECT id AS mapping_id, target_table, max(load_timestamp) AS last_attempt, max(succeeded_at) AS last_success,
       count(*) FILTER (lower(status) = 'failed' AND coalesce(load_timestamp > succeeded_at, true)) AS failures_since,
       CASE WHEN last_success IS NULL THEN 'NEVER' WHEN last_success < '2024-12-25' THEN 'STALE' ELSE 'FRESH' END
           AS freshness
FROM table_mtdt LEFT JOIN known ON mtdt_id = id WHERE active_flag GROUP BY id, target_table
"""

OUTAGES = f"""
SELECT target_object, min(load_timestamp) AS first_failed_at, max(load_timestamp) AS last_failed_at,
       count(*) AS failed_loads, recovered_at
FROM (SELECT *, min(load_timestamp) FILTER (lower(status) = 'success')
                OVER (PARTITION BY target_object ORDER BY load_timestamp DESC) AS recovered_at FROM {_DISTINCT_LOADS})
WHERE lower(status) = 'failed' GROUP BY target_object, recovered_at
"""

CONCURRENT_RUNS = f"""
WITH spans AS (FROM {_RUNS_WITH_NUMERIC_JOB_ID} WHERE end_ts > start_ts)
SELECT a.audit_id, a.job_id, a.start_ts, a.end_ts, count(*) AS other_runs
FROM spans a JOIN spans b
  ON a.job_id = b.job_id AND a.audit_id <> b.audit_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
GROUP BY ALL
"""

RECURRING_ERRORS = r"""
SELECT trim(regexp_replace(regexp_replace(
           translate(split_part(coalesce(error_message, ''), chr(10), 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') AS signature,
       count(*) AS errors, count(*) FILTER (lower(level) = 'fatal') AS fatal_errors,
       count(DISTINCT job_id) AS jobs, count(DISTINCT job_run_id) AS runs,
       min(error_timestamp) AS first_seen, max(error_timestamp) AS last_seen,
       first(error_id ORDER BY error_timestamp DESC, error_id DESC) AS latest_error_id
FROM error_log GROUP BY 1
"""

DOWNSTREAM_OBJECTS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT source_object, target_object FROM object_run_stats WHERE source_object <> target_object),
walks(upstream_object, downstream_object, hops) USING KEY (upstream_object, downstream_object) AS (
    SELECT source_object, target_object, 1 FROM links
    UNION ALL
    SELECT DISTINCT upstream_object, target_object, hops + 1
    FROM walks w JOIN links ON source_object = downstream_object
    WHERE NOT EXISTS (FROM recurring.walks known
                      WHERE known.upstream_object = w.upstream_object AND known.downstream_object = target_object))
FROM walks WHERE upstream_object <> downstream_object
"""
