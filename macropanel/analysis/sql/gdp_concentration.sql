WITH figures AS (
    FROM stored_panel WHERE indicator_id = 'NY.GDP.MKTP.CD' AND region <> 'nan' AND value > 0
),
placed AS (
    SELECT year, value, count(*) OVER (PARTITION BY year) AS n,
           sum(value) OVER (PARTITION BY year) AS total,
           row_number() OVER falling AS place, sum(value) OVER falling AS so_far
    FROM figures
    WINDOW falling AS (PARTITION BY year ORDER BY value DESC, country_code)
)
SELECT year, n AS countries, max(total) AS total_gdp, sum((value / total) ** 2) AS hhi,
       -- A row's distances to all larger ones add up to so_far - place * value.
       sum((so_far - place * value) / total) / n AS gini,
       min(place) FILTER (so_far >= total / 2) AS countries_for_half,
       sum(value / total) FILTER (place <= ceil(n / 10)) AS top_tenth_share
FROM placed
GROUP BY year, n
