"""Reference SQL for the comparisons and integrity checks."""

from tierline.supply.model import ITEM_KEY, ITEM_PAYLOAD
from tierline.supply.model_sql import (
    DEDUPLICATED_EXTRACTS,
    EXTRACT_CALENDAR,
    IS_ACTIVE,
    ITEM_VALUES,
    LATEST_EXTRACT,
    EARLIEST_EXTRACT,
    OPEN_END,
    changed_columns_sql,
    same,
)

_HASHED_COLUMNS = tuple(sorted(ITEM_PAYLOAD))

ITEM_SNAPSHOT_DIFF = f"""
SELECT coalesce(o.sku_id, n.sku_id) AS sku_id, coalesce(o.site_code, n.site_code) AS site_code,
       CASE WHEN o.extract_ts IS NULL THEN 'INSERT' WHEN n.extract_ts IS NULL THEN 'DELETE'
            WHEN {same("o", "n", ITEM_PAYLOAD)} THEN 'UNCHANGED' ELSE 'UPDATE' END AS change_type,
       CASE WHEN change_type = 'UPDATE' THEN {changed_columns_sql("o", "n", ITEM_PAYLOAD)} END AS changed_columns
FROM {EARLIEST_EXTRACT} o FULL JOIN {LATEST_EXTRACT} n ON {same("o", "n", ITEM_KEY)}
"""

DEMAND_DIFFERENCES = """
SELECT *, if(new_count > old_count, 'ADDED', 'REMOVED') AS change_type FROM (
    SELECT sku_id, site_code, week_start, units, revenue, promo_flag,
           count(*) FILTER (delivered_on = (SELECT min(delivered_on) FROM demand_history)) AS old_count,
           count(*) FILTER (delivered_on = (SELECT max(delivered_on) FROM demand_history)) AS new_count
    FROM demand_history GROUP BY sku_id, site_code, week_start, units, revenue, promo_flag)
WHERE old_count <> new_count
"""

DUPLICATE_ITEM_KEYS = f"""
SELECT extract_ts, sku_id, site_code, count(*) AS copies,
       count(DISTINCT to_json(row({ITEM_VALUES}))) AS distinct_payloads, max(extract_row_id) AS kept_row_id
FROM sku_extracts GROUP BY ALL HAVING count(*) > 1
"""

CHANGES_MISSED_BY_HASHES = f"""
WITH present AS (
    SELECT *, [v FOR v IN [{", ".join(f"{name}::VARCHAR" for name in _HASHED_COLUMNS)}] IF v IS NOT NULL] AS hashed
    FROM {DEDUPLICATED_EXTRACTS} JOIN {EXTRACT_CALENDAR} USING (extract_ts))
SELECT n.extract_ts, n.sku_id, n.site_code, {changed_columns_sql("o", "n", _HASHED_COLUMNS)} AS changed_columns
FROM present n JOIN present o ON o.night = n.night - 1 AND {same("o", "n", ITEM_KEY)}
WHERE o.hashed = n.hashed AND NOT {same("o", "n", ITEM_PAYLOAD)}
"""

COUNTS_PER_SITE = f"""
WITH batch AS {EARLIEST_EXTRACT},
sides AS (
    SELECT site_code, 1 AS sent, 0 AS live, 0 AS matched FROM batch
    UNION ALL
    SELECT site_code, 0, 1, (EXISTS (FROM batch b WHERE {same("b", "s", ITEM_KEY)}))::INT
    FROM sku_silver s WHERE {IS_ACTIVE})
SELECT site_code, sum(sent)::BIGINT AS batch_keys, sum(live)::BIGINT AS active_rows,
       sum(matched)::BIGINT AS matched_rows,
       if(batch_keys = active_rows, 'SUCCESS', 'FAILED') AS snapshot_status,
       if(batch_keys = matched_rows, 'SUCCESS', 'FAILED') AS increment_status
FROM sides GROUP BY site_code
"""

CONTENT_MISMATCHES = f"""
FROM (
    SELECT coalesce(b.sku_id, s.sku_id) AS sku_id, coalesce(b.site_code, s.site_code) AS site_code,
           CASE WHEN count(sv_start_stp) = 0 THEN 'MISSING_IN_SILVER'
                WHEN count(extract_ts) = 0 THEN 'MISSING_IN_SOURCE'
                WHEN count(sv_start_stp) > 1 THEN 'DOUBLED'
                WHEN NOT bool_and({same("b", "s", ITEM_PAYLOAD)}) THEN 'DIFFERENT' END AS finding,
           count(sv_start_stp) AS active_rows
    FROM {LATEST_EXTRACT} b FULL JOIN (FROM sku_silver WHERE {IS_ACTIVE}) s ON {same("b", "s", ITEM_KEY)}
    GROUP BY 1, 2)
WHERE finding IS NOT NULL
"""

INVALID_ITEM_HISTORIES = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM sku_silver),
judged AS (
    SELECT *, EXISTS (FROM numbered o WHERE {same("o", "s", ITEM_KEY)} AND o.row_no <> s.row_no
                      AND greatest(o.sv_start_stp, s.sv_start_stp) < least(o.sv_end_stp, s.sv_end_stp)) AS overlapping,
           if(sv_end_stp = {OPEN_END}, {IS_ACTIVE}, sv_delt_flg IN ('N', 'Y') AND sv_curr_vrsn_flg = 'N') AS flags_fit
    FROM numbered s)
SELECT sku_id, site_code, count(*) AS versions, count(*) FILTER ({IS_ACTIVE}) AS active_rows,
       count(*) FILTER (sv_end_stp <= sv_start_stp) AS empty_intervals,
       count(*) FILTER (overlapping) AS overlapping_rows, count(*) FILTER (flags_fit IS NOT TRUE) AS bad_flags
FROM judged GROUP BY sku_id, site_code HAVING active_rows > 1 OR empty_intervals + overlapping_rows + bad_flags > 0
"""

MISSED_CHANGES_PER_DAY = """
SELECT arrived_at::DATE AS arrival_date, count(*) AS updates, count(*) FILTER (late_by > 0) AS missed,
       count(*) FILTER (row_update_stp IS NULL) AS unstamped,
       coalesce((max(late_by) FILTER (late_by > 0) + 999999) // 1000000, 0) AS lookback_seconds
FROM (SELECT DISTINCT ON (update_id) *, epoch_us(arrived_at::DATE::TIMESTAMP) - epoch_us(row_update_stp) AS late_by
      FROM po_line_updates)
GROUP BY 1
"""
