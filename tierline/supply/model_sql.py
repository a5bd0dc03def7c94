"""SQL fragments shared by the DuckDB reference queries."""

from tierline.supply.model import ITEM_PAYLOAD, LINE_PAYLOAD

ITEM_VALUES = ", ".join(ITEM_PAYLOAD)
LINE_VALUES = ", ".join(LINE_PAYLOAD)
IS_ACTIVE = "coalesce(sv_delt_flg = 'N' AND sv_curr_vrsn_flg = 'Y', false)"
OPEN_END = "TIMESTAMP '9999-12-31 23:59:59'"

# One row per extract and item key.
DEDUPLICATED_EXTRACTS = """(
    SELECT * FROM sku_extracts
    QUALIFY row_number() OVER (PARTITION BY extract_ts, sku_id, site_code ORDER BY extract_row_id DESC) = 1)"""
EARLIEST_EXTRACT = f"(FROM {DEDUPLICATED_EXTRACTS} WHERE extract_ts = (SELECT min(extract_ts) FROM sku_extracts))"
LATEST_EXTRACT = f"(FROM {DEDUPLICATED_EXTRACTS} WHERE extract_ts = (SELECT max(extract_ts) FROM sku_extracts))"
EXTRACT_CALENDAR = """(
    SELECT extract_ts, row_number() OVER (ORDER BY extract_ts) AS night,
           lead(extract_ts) OVER (ORDER BY extract_ts) AS next_ts
    FROM (SELECT DISTINCT extract_ts FROM sku_extracts))"""

LATEST_ORDER_LINES = """
    SELECT * FROM po_line_updates
    QUALIFY row_number() OVER (PARTITION BY po_id, line_no ORDER BY row_update_stp DESC NULLS LAST, update_id DESC) = 1
"""


def same(left: str, right: str, columns: tuple[str, ...]) -> str:
    """Build a null-safe equality condition on ``columns`` between two table aliases."""
    return (
        "("
        + " AND ".join(
            f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
        )
        + ")"
    )


def changed_columns_sql(left: str, right: str, columns: tuple[str, ...]) -> str:
    """Build an expression for the comma-separated names of the columns that differ between two table aliases."""
    cases = ", ".join(
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in columns
    )
    return f"concat_ws(',', {cases})"


def format_timestamp_sql(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S')"
