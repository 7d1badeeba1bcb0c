WITH
-- include operators._cleaned
SELECT *, rank() OVER (PARTITION BY as_of, year ORDER BY gdp DESC) AS rank_by_year,
       rank() OVER (PARTITION BY as_of, year, region ORDER BY gdp DESC) AS rank_by_region
FROM (
    SELECT as_of, year, country_code, region, last(value ORDER BY fetched_at, obs_id) AS gdp
    FROM usable
    JOIN (SELECT make_date(unnest(range(2023, 2027)), 1, 1) AS as_of)
        ON epoch_us(landed_at) < epoch_us(as_of::TIMESTAMP)
    WHERE indicator_id = 'NY.GDP.MKTP.CD' AND region <> 'nan'
    GROUP BY ALL
)
