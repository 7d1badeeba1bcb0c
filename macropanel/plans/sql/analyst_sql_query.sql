SELECT year, country_code, country_name, region, value AS gdp, cpi, unemployment
FROM stored_panel
JOIN (
    SELECT year, country_code,
           max(value) FILTER (indicator_id = 'FP.CPI.TOTL') AS cpi,
           max(value) FILTER (indicator_id = 'SL.UEM.TOTL.ZS') AS unemployment
    FROM stored_panel
    GROUP BY ALL
) USING (year, country_code)
WHERE indicator_id = 'NY.GDP.MKTP.CD' AND year BETWEEN 2019 AND 2021 AND region <> 'nan'
