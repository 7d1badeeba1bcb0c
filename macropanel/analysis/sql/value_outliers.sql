SELECT indicator_id, country_code, year, value, series_median,
       median(abs(value - series_median)) OVER series AS series_mad,
       0.6745 * (value - series_median) / series_mad AS score
FROM (
    SELECT *, median(value) OVER (PARTITION BY indicator_id, country_code) AS series_median
    FROM stored_panel
)
WINDOW series AS (PARTITION BY indicator_id, country_code)
QUALIFY count(*) OVER series >= 8 AND series_mad > 0 AND abs(score) > 3.5
