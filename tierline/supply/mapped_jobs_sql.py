"""DuckDB reference queries for the mapping table checks."""

MAPPING_PROBLEMS = r"""
WITH active AS (
    SELECT *, coalesce(trim(target_catalog, ' '), '') = '' OR coalesce(trim(target_schema, ' '), '') = ''
              OR coalesce(trim(target_table, ' '), '') = '' AS no_target,
           coalesce(trim(primary_key, ' '), '') AS key_list
    FROM table_mtdt WHERE active_flag)
SELECT id AS mapping_id, 'UNKNOWN_JOB' AS problem FROM active a
WHERE NOT EXISTS (FROM job_mtdt j WHERE j.job_id = a.job_id)
UNION ALL SELECT id, 'BAD_SOURCE_TYPE' FROM active
WHERE coalesce(lower(source_type), '') NOT IN ('table', 'jdbc', 'blob', 'file')
UNION ALL SELECT id, 'NO_SOURCE' FROM active
WHERE coalesce(trim(source_table, ' '), '') = ''
  AND (coalesce(trim(transformation_code, ' '), '') = '' OR lower(transformation_code) = 'null')
UNION ALL SELECT id, 'NO_TARGET' FROM active WHERE no_target
UNION ALL SELECT id, 'BAD_KEY_LIST' FROM active
WHERE key_list <> '' AND NOT regexp_full_match(
    replace(regexp_replace(key_list, $$'[^']+'|"[^"]+"$$, chr(1), 'g'), ' ', ''), '\[(\x01(,\x01)*)?\]')
UNION ALL SELECT id, 'KEYLESS_MERGE' FROM active
WHERE lower(flow_type) = 'silver' AND replace(key_list, ' ', '') IN ('', '[]')
UNION ALL SELECT id, 'NO_WATERMARK' FROM active
WHERE lower(load_type) = 'incremental' AND coalesce(trim(watermark_column, ' '), '') = ''
UNION ALL SELECT id, 'SHARED_TARGET' FROM active WHERE NOT no_target
QUALIFY count(*) OVER (PARTITION BY lower(target_catalog), lower(target_schema), lower(target_table)) > 1
"""

MAPPING_WAVES = """
WITH RECURSIVE active AS (FROM table_mtdt WHERE active_flag),
feeds AS (
    SELECT a.id AS feeder, b.id AS fed FROM active a JOIN active b
      ON regexp_replace(lower(a.target_catalog), '^(dev|stg|prd)_', '')
         = regexp_replace(lower(b.source_catalog), '^(dev|stg|prd)_', '')
     AND lower(a.target_schema) = lower(b.source_schema) AND lower(a.target_table) = lower(b.source_table)),
reaches AS (FROM feeds UNION SELECT r.feeder, f.fed FROM reaches r JOIN feeds f ON f.feeder = r.fed),
stuck AS (SELECT DISTINCT fed AS id FROM reaches WHERE feeder IN (SELECT fed FROM reaches WHERE feeder = fed)),
depths AS (
    SELECT id, 0 AS depth FROM active WHERE id NOT IN (FROM stuck)
    UNION SELECT fed, depth + 1 FROM depths JOIN feeds ON feeder = id WHERE fed NOT IN (FROM stuck))
SELECT id AS mapping_id, (SELECT count(*) FROM feeds WHERE fed = a.id)::INT AS feeders,
       id IN (FROM stuck) AS blocked, (SELECT max(depth) FROM depths d WHERE d.id = a.id)::INT AS wave
FROM active a
"""
