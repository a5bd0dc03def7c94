"""Reference SQL for the output of the silver jobs."""

from tierline.supply.model import ITEM_KEY, ITEM_PAYLOAD
from tierline.supply.model_sql import (
    DEDUPLICATED_EXTRACTS,
    EXTRACT_CALENDAR,
    IS_ACTIVE,
    ITEM_VALUES,
    LINE_VALUES,
    LATEST_EXTRACT,
    EARLIEST_EXTRACT,
    OPEN_END,
    format_timestamp_sql,
    same,
)

_QUARTERLY_BATCHES = """(
    SELECT *, (date_trunc('quarter', arrived_at) + INTERVAL 3 MONTH)::TIMESTAMP AS merged_at FROM po_line_updates
    QUALIFY row_number() OVER (
        PARTITION BY po_id, line_no, merged_at ORDER BY row_update_stp DESC NULLS LAST, update_id DESC) = 1)"""

FIRST_ITEM_VERSIONS = f"""
SELECT sku_id, site_code, {ITEM_VALUES}, 'run_1' AS bz_run_id,
       TIMESTAMP '2025-01-01' AS sv_start_stp, '9999-12-31 23:59:59' AS sv_end_stp,
       TIMESTAMP '2025-01-01' AS sv_add_stp, 'svc_loader' AS sv_add_user_id,
       TIMESTAMP '2025-01-01' AS sv_update_stp, 'svc_loader' AS sv_update_user_id,
       'N' AS sv_delt_flg, 'Y' AS sv_curr_vrsn_flg
FROM {LATEST_EXTRACT}
"""

ITEMS_AFTER_SNAPSHOT_MERGE = f"""
WITH batch AS {EARLIEST_EXTRACT},
judged AS (
    SELECT *, (SELECT min(extract_ts) FROM batch) AS merged_at,
        {IS_ACTIVE} AND NOT EXISTS (FROM batch b WHERE {same("b", "s", ITEM_KEY + ITEM_PAYLOAD)}) AS closes,
        NOT EXISTS (FROM batch b WHERE {same("b", "s", ITEM_KEY)}) AS vanished
    FROM sku_silver s)
SELECT sku_id, site_code, {ITEM_VALUES}, sv_start_stp,
       {format_timestamp_sql("if(closes, merged_at, sv_end_stp)")} AS sv_end_stp,
       if(closes, merged_at, sv_update_stp) AS sv_update_stp,
       if(closes AND vanished, 'Y', sv_delt_flg) AS sv_delt_flg,
       if(closes, 'N', sv_curr_vrsn_flg) AS sv_curr_vrsn_flg
FROM judged
UNION ALL
SELECT sku_id, site_code, {ITEM_VALUES}, extract_ts, '9999-12-31 23:59:59', extract_ts, 'N', 'Y' FROM batch b
WHERE NOT EXISTS (FROM sku_silver s WHERE {IS_ACTIVE} AND {same("b", "s", ITEM_KEY + ITEM_PAYLOAD)})
"""

UPSERTED_ORDER_LINES = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY po_id, line_no ORDER BY row_update_stp NULLS FIRST, update_id) AS standing
    FROM {_QUARTERLY_BATCHES}),
writes AS (
    FROM ranked QUALIFY standing > coalesce(max(standing) OVER (
        PARTITION BY po_id, line_no ORDER BY merged_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
SELECT * EXCLUDE (merged_at, standing), (count(*) OVER (PARTITION BY po_id, line_no))::INT AS times_written
FROM writes QUALIFY row_number() OVER (PARTITION BY po_id, line_no ORDER BY merged_at DESC) = 1
"""

QUARTERLY_ORDER_LINE_VERSIONS = f"""
WITH openings AS (
    FROM {_QUARTERLY_BATCHES} QUALIFY to_json(row({LINE_VALUES})) IS DISTINCT FROM
        lag(to_json(row({LINE_VALUES}))) OVER (PARTITION BY po_id, line_no ORDER BY merged_at)),
spans AS (SELECT *, lead(merged_at) OVER (PARTITION BY po_id, line_no ORDER BY merged_at) AS ends_at FROM openings)
SELECT po_id, line_no, {LINE_VALUES}, merged_at AS sv_start_stp,
       {format_timestamp_sql(f"coalesce(ends_at, {OPEN_END})")} AS sv_end_stp, if(ends_at IS NULL, 'Y', 'N') AS sv_curr_vrsn_flg
FROM spans
"""

ITEM_HISTORY_FROM_EXTRACTS = f"""
WITH present AS (FROM {DEDUPLICATED_EXTRACTS} JOIN {EXTRACT_CALENDAR} USING (extract_ts)),
stretches AS (
    SELECT sku_id, site_code, {ITEM_VALUES}, min(extract_ts) AS sv_start_stp,
           max(coalesce(next_ts, {OPEN_END})) AS ends_at
    FROM (SELECT *, night - row_number() OVER (PARTITION BY sku_id, site_code, {ITEM_VALUES} ORDER BY night) AS stretch
          FROM present)
    GROUP BY sku_id, site_code, {ITEM_VALUES}, stretch)
SELECT * EXCLUDE (ends_at), {format_timestamp_sql("ends_at")} AS sv_end_stp,
       if(ends_at = {OPEN_END} OR EXISTS (FROM present p WHERE p.extract_ts = ends_at AND {same("p", "s", ITEM_KEY)}),
          'N', 'Y') AS sv_delt_flg,
       if(ends_at = {OPEN_END}, 'Y', 'N') AS sv_curr_vrsn_flg
FROM stretches s
"""

ITEMS_AT_MIDYEAR = f"""
SELECT sku_id, site_code, {ITEM_VALUES}, bz_run_id FROM sku_silver
WHERE sv_start_stp <= '2024-07-01 02:00:00' AND sv_end_stp > '2024-07-01 02:00:00'
"""

COMPACTED_ITEM_HISTORY = f"""
WITH spans AS (
    SELECT sku_id, site_code, {ITEM_VALUES}, sv_start_stp, max(sv_end_stp) AS ends_at, count(*) AS copies
    FROM sku_silver WHERE sv_end_stp > sv_start_stp GROUP BY ALL),
gaps AS (
    SELECT *, coalesce(sv_start_stp > max(ends_at) OVER (
        PARTITION BY sku_id, site_code, {ITEM_VALUES} ORDER BY sv_start_stp
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS after_gap
    FROM spans),
islands AS (
    SELECT *, sum(after_gap) OVER (PARTITION BY sku_id, site_code, {ITEM_VALUES} ORDER BY sv_start_stp) AS island
    FROM gaps)
SELECT sku_id, site_code, {ITEM_VALUES}, min(sv_start_stp) AS sv_start_stp, {format_timestamp_sql("max(ends_at)")} AS sv_end_stp,
       sum(copies)::BIGINT AS rows_merged
FROM islands GROUP BY sku_id, site_code, {ITEM_VALUES}, island
"""

ROLLED_BACK_ITEMS = f"""
SELECT sku_id, site_code, {ITEM_VALUES}, sv_start_stp,
       {format_timestamp_sql(f"if(reopens, {OPEN_END}, sv_end_stp)")} AS sv_end_stp,
       if(reopens, sv_add_stp, sv_update_stp) AS sv_update_stp,
       if(reopens, 'N', sv_delt_flg) AS sv_delt_flg, if(reopens, 'Y', sv_curr_vrsn_flg) AS sv_curr_vrsn_flg
FROM (SELECT *, sv_end_stp > '2024-10-01 02:00:00' AND sv_end_stp <> {OPEN_END} AS reopens FROM sku_silver)
WHERE sv_start_stp <= '2024-10-01 02:00:00'
"""
