"""Reference SQL for the catalog metadata and gold control table after provisioning."""

LAYER_COLUMNS = """
WITH sources AS (
    SELECT table_name, ordinal_position, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name IN ('sku_extracts', 'po_line_updates', 'demand_history')),
layers(layer, added) AS (VALUES
    ('bronze', ['composite_hash', 'row_hash', 'bz_add_stp', 'bz_run_id']),
    ('silver', ['composite_hash', 'row_hash', 'bz_run_id', 'sv_start_stp', 'sv_end_stp', 'sv_add_stp',
                'sv_add_user_id', 'sv_update_stp', 'sv_update_user_id', 'sv_delt_flg', 'sv_curr_vrsn_flg']),
    ('gold', ['bz_run_id'])),
copied AS (SELECT *, unnest(['bronze', 'silver', 'gold']) AS layer FROM sources),
audit AS (SELECT layer, unnest(added) AS column_name, generate_subscripts(added, 1) AS place FROM layers)
SELECT table_name AS source_table, layer, ordinal_position::INT AS column_no, column_name, data_type FROM copied
UNION ALL
SELECT table_name, layer, (width + place)::INT, column_name,
       CASE WHEN ends_with(column_name, '_stp') THEN 'timestamp_ntz' ELSE 'string' END
FROM (SELECT table_name, layer, count(*) AS width FROM copied GROUP BY ALL) JOIN audit USING (layer)
"""

TABLE_TAGS = """
SELECT layer, target_table,
       unnest(['medallion_layer', 'data_classification', 'regulated_classification']) AS tag_name,
       unnest([CASE layer WHEN 'bronze' THEN 'bz' ELSE 'gd' END, 'Internal', 'Internal']) AS tag_value
FROM (SELECT DISTINCT lower(flow_type) AS layer, lower(target_table) AS target_table FROM table_mtdt
      WHERE target_schema = 'supply' AND target_table IS NOT NULL AND lower(flow_type) IN ('bronze', 'gold'))
"""

SEEDED_GOLD_CONTROL = """
SELECT table_name, load_date, is_history FROM gold_control_tbl
UNION ALL
SELECT DISTINCT upper(target_table), NULL::TIMESTAMP, true FROM table_mtdt
WHERE lower(flow_type) = 'gold' AND target_table IS NOT NULL
  AND upper(target_table) NOT IN (SELECT table_name FROM gold_control_tbl)
"""
