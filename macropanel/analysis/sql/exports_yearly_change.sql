WITH figures AS (
    FROM stored_panel WHERE indicator_id = 'TX.VAL.MRCH.XD.WD' AND region <> 'nan'
)
SELECT f.country_code, f.year, f.value AS exports, p.value AS previous, f.value - p.value AS change,
       100 * change / nullif(p.value, 0) AS change_pct,
       f.value / nullif(arg_min(f.value, f.year) OVER (PARTITION BY f.country_code), 0) AS times_first
FROM figures f
LEFT JOIN figures p ON p.country_code = f.country_code AND p.year = f.year - 1
