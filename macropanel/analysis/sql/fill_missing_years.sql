SELECT g.*, a.year < g.year AS filled,
       if(filled, a.value + (b.value - a.value) * (g.year - a.year) / (b.year - a.year), a.value)
           AS linear_value,
       a.value AS carried_value
FROM (
    SELECT indicator_id, country_code, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM stored_panel
    GROUP BY indicator_id, country_code
) g
ASOF JOIN stored_panel a
    ON a.indicator_id = g.indicator_id AND a.country_code = g.country_code AND a.year <= g.year
ASOF JOIN stored_panel b
    ON b.indicator_id = g.indicator_id AND b.country_code = g.country_code AND b.year >= g.year
