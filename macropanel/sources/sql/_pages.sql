page_kinds AS (
    SELECT *,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
                WHEN json_type(reply) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
                WHEN json_array_length(reply, '$[1]') > 0 THEN 'data'
                ELSE 'end' END AS kind
    FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS reply FROM api_pages)
),
request_stops AS (
    SELECT r.*, coalesce(p.kind, 'missing') AS stop_reason
    FROM (
        SELECT request_id, indicator_id, request_year,
               (1 + count(*) FILTER (kind = 'data' AND page = nth))::INT AS stop_page
        FROM (
            SELECT *, row_number() OVER (PARTITION BY request_id, kind ORDER BY page) AS nth
            FROM page_kinds
        )
        GROUP BY ALL
    ) r
    LEFT JOIN page_kinds p ON p.request_id = r.request_id AND p.page = r.stop_page
),
page_records AS (
    SELECT request_id, page, position::INT AS position,
           record ->> '$.indicator.id' AS indicator_id,
           record ->> '$.indicator.value' AS indicator_value,
           record ->> '$.country.id' AS country_id,
           record ->> '$.country.value' AS country_value,
           record ->> 'countryiso3code' AS countryiso3code,
           record ->> 'date' AS date,
           (record ->> 'value')::DOUBLE AS value,
           record ->> 'unit' AS unit,
           record ->> 'obs_status' AS obs_status,
           (record ->> 'decimal')::INT AS decimal
    FROM (
        SELECT request_id, page, unnest(list) AS record, generate_subscripts(list, 1) AS position
        FROM (SELECT *, json_extract(reply, '$[1][*]') AS list FROM page_kinds WHERE kind = 'data')
    )
),
delivered AS (
    SELECT r.*, s.indicator_id AS requested_id, s.request_year, s.stop_reason
    FROM page_records r
    JOIN request_stops s ON r.request_id = s.request_id AND r.page < s.stop_page
)
