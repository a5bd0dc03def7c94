"""DuckDB reference queries for the gold jobs."""

from tierline.supply.model_sql import IS_ACTIVE, ITEM_VALUES, LATEST_ORDER_LINES

ORDER_LINES_PER_STATUS = f"""
SELECT upper(trim(line_status, ' ')) AS line_status, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * unit_price::DECIMAL(25, 2)), 0)::DECIMAL(38, 2) AS total_value, 'SUCCESS' AS load_status
FROM ({LATEST_ORDER_LINES}) GROUP BY 1
"""

LIVE_ITEMS = f"SELECT sku_id, site_code, {ITEM_VALUES}, bz_run_id FROM sku_silver WHERE {IS_ACTIVE}"

PENDING_ITEM_CHANGES = f"""
WITH states AS (
    SELECT table_name, max(load_date) AS last_load,
           max(load_date) IS NULL OR coalesce(bool_or(is_history), false) AS is_full
    FROM (SELECT DISTINCT upper(target_table) AS table_name FROM table_mtdt
          WHERE lower(flow_type) = 'gold' AND source_table = 'sku_silver' AND target_table IS NOT NULL)
    LEFT JOIN gold_control_tbl USING (table_name) GROUP BY table_name),
items AS (
    SELECT max(sv_update_stp) AS changed_at, bool_or({IS_ACTIVE}) AS live FROM sku_silver GROUP BY sku_id, site_code)
SELECT table_name, last_load AS load_date, if(is_full, 'FULL', 'INCREMENTAL') AS load_mode,
       (SELECT count(*) FROM items WHERE live AND (is_full OR changed_at > last_load)) AS keys_to_write,
       (SELECT count(*) FROM items WHERE NOT live AND NOT is_full AND changed_at > last_load) AS keys_to_remove
FROM states
"""

COSTED_ORDER_CHANGES = """
SELECT update_id, u.sku_id, u.site_code, sv_start_stp AS version_start, unit_cost,
       (quantity * (unit_price::DECIMAL(25, 2) - unit_cost))::DECIMAL(38, 2) AS price_variance
FROM po_line_updates u LEFT JOIN sku_silver s
  ON s.sku_id = u.sku_id AND s.site_code = u.site_code
 AND sv_start_stp <= row_update_stp AND row_update_stp < sv_end_stp
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY sv_start_stp DESC, unit_cost DESC NULLS LAST) = 1
"""

OPEN_ORDER_VALUE = f"""
SELECT (grouping(supplier_id) + grouping(site_code))::INT AS total_level, supplier_id, site_code,
       count(*) AS line_count, coalesce(sum(line_value), 0)::DECIMAL(38, 2) AS open_value,
       coalesce(sum(line_value) FILTER (due_date < '2025-01-01'), 0)::DECIMAL(38, 2) AS overdue_value
FROM (SELECT *, quantity * unit_price::DECIMAL(25, 2) AS line_value FROM ({LATEST_ORDER_LINES}))
WHERE upper(trim(line_status, ' ')) IN ('OPEN', 'CONFIRMED')
GROUP BY ROLLUP (supplier_id, site_code) HAVING count(*) > 0
"""

FINAL_SUCCESSORS = f"""
WITH RECURSIVE links AS (
    SELECT sku_id, min(replaced_by) AS successor FROM sku_silver
    WHERE {IS_ACTIVE} AND sku_id IS NOT NULL AND replaced_by IS NOT NULL GROUP BY sku_id),
ending AS (
    SELECT sku_id, successor AS final_sku_id, 1 AS hops FROM links WHERE successor NOT IN (SELECT sku_id FROM links)
    UNION ALL SELECT l.sku_id, final_sku_id, hops + 1 FROM links l JOIN ending e ON e.sku_id = l.successor)
SELECT sku_id, final_sku_id, hops, hops IS NULL AS in_loop FROM links LEFT JOIN ending USING (sku_id)
"""
