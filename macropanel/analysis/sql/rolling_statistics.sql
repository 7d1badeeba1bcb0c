SELECT p.indicator_id, p.country_code, p.year, p.value, count(*)::INT AS years_used,
       avg(s.value) AS moving_mean, max(s.value) AS moving_max, stddev_samp(s.value) AS moving_sd
FROM stored_panel p
JOIN stored_panel s ON s.indicator_id = p.indicator_id AND s.country_code = p.country_code
    AND s.year BETWEEN p.year - 4 AND p.year
GROUP BY ALL
