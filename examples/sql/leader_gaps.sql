-- How far each economy lies behind its region's leader. It reads the stored region_summary.
SELECT region, country_code, indicator_id, year, value, economies, leader,
       highest - value AS gap, value = lowest AS is_lowest
FROM stored_panel
JOIN region_summary USING (indicator_id, year, region)
