"""DuckDB reference queries for the landed file inspection jobs."""

DRIFTING_HEADERS = r"""
WITH lines AS (
    SELECT *, coalesce(nullif(src_delimiter, ''), ',') AS mark,
           lower(regexp_extract(replace(ltrim(decode(file_bytes), chr(65279)), chr(13) || chr(10), chr(10)), '[^\n]+'))
               AS header
    FROM landed_files WHERE ends_with(file_path, '.csv') AND octet_length(file_bytes) > 0),
headers AS (
    SELECT file_path, source_system,
           ['receipt_id', 'po_id', 'line_no', 'quantity', 'unit_price', 'received_at', 'remark'] AS expected,
           [if(regexp_full_match(n, '"([^"]|"")*"'), replace(n[2:-2], '""', '"'), n)
            FOR n IN regexp_extract_all(header || mark, '("(?:[^"]|"")*"|.*?)' || regexp_escape(mark), 1)
            IF header <> ''] AS names
    FROM lines)
SELECT file_path, source_system,
       coalesce(array_to_string(list_sort([n FOR n IN expected IF NOT list_contains(names, n)]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN names IF NOT list_contains(expected, n)])), ','),
                '') AS extra_columns,
       places <> list_sort(places) AS reordered
FROM (SELECT *, [list_position(names, n) FOR n IN expected IF list_contains(names, n)] AS places FROM headers)
WHERE names <> expected
"""

REDELIVERED_FILES = """
WITH compared AS (
    SELECT file_path, octet_length(file_bytes) AS size_bytes,
           first(file_path) OVER (PARTITION BY file_bytes ORDER BY announced_at, file_path) AS by_content,
           first(file_path) OVER (PARTITION BY split_part(file_path, '/', -1) ORDER BY announced_at, file_path)
               AS by_name
    FROM landed_files WHERE octet_length(file_bytes) > 0)
SELECT file_path, if(by_content <> file_path, 'SAME_CONTENT', 'SAME_NAME') AS kind,
       if(by_content <> file_path, by_content, by_name) AS first_path, size_bytes
FROM compared WHERE by_content <> file_path OR by_name <> file_path
"""
