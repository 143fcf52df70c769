WITH records AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields
    FROM export_lines
),
raw AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS raw_name
    FROM records
    WHERE is_header
),
named AS (
    SELECT *, lower(regexp_replace(trim(regexp_replace(raw_name, '[^A-Za-z0-9_ ]', '', 'g')), ' +', '_', 'g')) AS name
    FROM raw
)
SELECT *, count(*) OVER (PARTITION BY file_name, name) > 1 AS clashes
FROM named
