"""Reference SQL for the gold tables after a silver rollback."""

GOLD_ITEMS_AFTER_ROLLBACK = """
SELECT gold_schema, sku_id, site_code, sku_name, sku_status, supplier_id, unit_cost, buyer, planner, replaced_by,
       bz_run_id
FROM sku_silver, (VALUES ('sales'), ('planning')) AS gold(gold_schema)
WHERE sv_start_stp <= TIMESTAMP '2024-10-01 02:00:00'
  AND (sv_delt_flg = 'N' AND sv_curr_vrsn_flg = 'Y'
       OR sv_end_stp > TIMESTAMP '2024-10-01 02:00:00' AND sv_end_stp <> TIMESTAMP '9999-12-31 23:59:59')
"""
