"""DuckDB reference queries for the export jobs."""

from tierline.supply.model import ITEM_KEY, ITEM_PAYLOAD
from tierline.supply.model_sql import (
    DEDUPLICATED_EXTRACTS,
    EXTRACT_CALENDAR,
    IS_ACTIVE,
    same,
)

ALL_ORDER_CHANGES = "SELECT * FROM po_line_updates"

EXTRACTS_WITHOUT_EMPTY_STRINGS = """
SELECT * REPLACE (nullif(site_code, '') AS site_code, nullif(sku_name, '') AS sku_name,
                  nullif(sku_status, '') AS sku_status, nullif(buyer, '') AS buyer, nullif(planner, '') AS planner)
FROM sku_extracts
"""

PUBLIC_ITEMS = f"""
SELECT sku_id, site_code, sku_name, sku_status, supplier_id, replaced_by, bz_run_id FROM sku_silver WHERE {IS_ACTIVE}
"""

ITEM_CHANGE_FEED = f"""
WITH present AS (FROM {DEDUPLICATED_EXTRACTS} JOIN {EXTRACT_CALENDAR} USING (extract_ts))
SELECT n.extract_ts, if(o.night IS NULL, 'INSERT', 'UPDATE') AS change_type,
       n.* EXCLUDE (extract_row_id, extract_ts, night, next_ts)
FROM present n LEFT JOIN present o ON o.night = n.night - 1 AND {same("o", "n", ITEM_KEY)}
WHERE o.night IS NULL OR NOT {same("o", "n", ITEM_PAYLOAD)}
UNION ALL
SELECT next_ts, 'DELETE', * EXCLUDE (extract_row_id, extract_ts, night, next_ts) FROM present o
WHERE next_ts IS NOT NULL AND NOT EXISTS (FROM present n WHERE n.night = o.night + 1 AND {same("o", "n", ITEM_KEY)})
"""
