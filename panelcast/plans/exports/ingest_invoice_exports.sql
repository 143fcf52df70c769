WITH records AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields
    FROM export_lines
),
headers AS (
    SELECT file_name, [
        lower(regexp_replace(trim(regexp_replace(raw_name, '[^A-Za-z0-9_ ]', '', 'g')), ' +', '_', 'g'))
        FOR raw_name IN fields
    ] AS names
    FROM records
    WHERE is_header
),
picked AS (
    SELECT file_name, line_no,
        fields[list_position(names, 'date')] AS day_text,
        nullif(nullif(fields[list_position(names, 'store_number')], ''), 'NA') AS store_text,
        nullif(nullif(fields[list_position(names, 'sale_dollars')], ''), 'NA') AS amount_text,
        CASE WHEN list_sort([name FOR name IN names IF name IN ('date', 'sale_dollars', 'store_number')])
                IS DISTINCT FROM ['date', 'sale_dollars', 'store_number'] THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
            WHEN NOT regexp_full_match(store_text, '[0-9]{1,18}')
                OR NOT regexp_full_match(amount_text, '-?[0-9]{1,18}([.][0-9]+)?') THEN 'bad_number'
            WHEN NOT regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                OR try_strptime(day_text, '%m/%d/%Y') IS NULL THEN 'bad_date'
            ELSE 'ok' END AS status
    FROM records JOIN headers USING (file_name)
    WHERE NOT is_header
)
SELECT file_name, line_no, status,
    CASE WHEN status = 'ok' THEN try_strptime(day_text, '%m/%d/%Y')::DATE END AS date,
    CASE WHEN status = 'ok' THEN try_cast(store_text AS BIGINT) END AS store_number,
    CASE WHEN status = 'ok' THEN try_cast(amount_text AS DOUBLE) END AS sale_dollars
FROM picked
