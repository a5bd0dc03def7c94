"""DuckDB reference queries for the bronze jobs."""

INCREMENTALLY_LOADED_CHANGES = """
WITH first_run AS (
    SELECT *, 1 AS run_no FROM po_line_updates WHERE arrived_at < '2024-05-01' AND row_update_stp > '1900-01-01'),
two_runs AS (
    FROM first_run UNION ALL SELECT *, 2 FROM po_line_updates WHERE arrived_at < '2024-09-01'
    AND row_update_stp > (SELECT coalesce(max(row_update_stp), '1900-01-01') FROM first_run)),
three_runs AS (
    FROM two_runs UNION ALL SELECT *, 3 FROM po_line_updates
    WHERE row_update_stp > (SELECT coalesce(max(row_update_stp), '1900-01-01') FROM two_runs))
SELECT update_id, po_id, line_no, row_update_stp, run_no FROM three_runs
"""

LATEST_SNAPSHOT = """
SELECT *, 'run_2' AS bz_run_id FROM sku_extracts WHERE extract_ts = (SELECT max(extract_ts) FROM sku_extracts)
"""

CONFORMED_DEMAND = r"""
WITH trimmed AS (
    SELECT sku_id, site_code, nullif(trim(week_start, ' '), '') AS w, nullif(trim(units, ' '), '') AS u,
           nullif(trim(revenue, ' '), '') AS r, nullif(lower(trim(promo_flag, ' ')), '') AS p
    FROM demand_history),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(w, '\d{4}-\d\d-\d\d') THEN try_cast(w AS DATE) END AS week_start,
        CASE WHEN regexp_full_match(u, '[+-]?\d+') THEN try_cast(u AS INT) END AS units,
        CASE WHEN regexp_full_match(r, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(r AS DECIMAL(12, 2)) END AS revenue,
        CASE WHEN p IN ('true', 't', 'yes', 'y', '1') THEN true
             WHEN p IN ('false', 'f', 'no', 'n', '0') THEN false END AS promo_flag
    FROM trimmed)
SELECT week_start, sku_id, site_code, units, revenue, promo_flag,
       concat_ws(',', CASE WHEN w IS NOT NULL AND week_start IS NULL THEN 'week_start' END,
                      CASE WHEN u IS NOT NULL AND units IS NULL THEN 'units' END,
                      CASE WHEN r IS NOT NULL AND revenue IS NULL THEN 'revenue' END,
                      CASE WHEN p IS NOT NULL AND promo_flag IS NULL THEN 'promo_flag' END) AS unfit_columns
FROM typed
"""
