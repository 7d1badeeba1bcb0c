class_rows AS (
    SELECT file_id, edition, line_no, fields[1] AS economy, fields[2] AS code, fields[3] AS region,
           fields[4] AS income_group, fields[5] AS lending_category
    FROM (
        SELECT *,
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM class_lines
        WHERE line_no > 1 AND trim(line, ' ') <> ''
    )
),
listings AS (
    SELECT edition, code, region, income_group
    FROM class_rows
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition, code ORDER BY file_id DESC, line_no DESC) = 1
)
