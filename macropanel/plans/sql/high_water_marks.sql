SELECT indicator_id, max_year,
       coalesce((max_year + 1) || ':' || (max_year + 1), '2019:2021') AS date_range,
       source_year, if(source_year < max_year, 0, source_year - max_year) AS years_behind
FROM (
    SELECT indicator_id,
           (SELECT max(year) FROM stored_panel WHERE indicator_id = r.indicator_id) AS max_year,
           (
               SELECT max(try_cast(date AS INT)) FROM observations
               WHERE indicator.id = r.indicator_id AND regexp_full_match(date, '[0-9]{4}')
                   AND isfinite(value)
           ) AS source_year
    FROM indicator_registry r
)
