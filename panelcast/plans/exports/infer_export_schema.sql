WITH records AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields
    FROM export_lines
),
cells AS (
    SELECT file_name, is_header, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field
    FROM (FROM records QUALIFY len(fields) = max(len(fields)) FILTER (is_header) OVER (PARTITION BY file_name))
),
valued AS (SELECT *, CASE WHEN NOT is_header AND field NOT IN ('', 'NA') THEN field END AS value FROM cells)
SELECT file_name, position,
    CASE WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        WHEN bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
            AND count(try_cast(value AS DATE)) = count(value) THEN 'date'
        ELSE 'string' END AS data_type,
    count(value) AS n_values, count(*) - 1 - count(value) AS n_missing
FROM valued
GROUP BY file_name, position
