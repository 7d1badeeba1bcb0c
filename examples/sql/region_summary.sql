-- Each region's size, extremes and leading economy, for every indicator and year.
-- Build it with:  python -m macropanel build job.yaml examples/sql region_summary leader_gaps
SELECT indicator_id, year, region,
       count(*) AS economies, min(value) AS lowest, max(value) AS highest,
       min_by(country_code, struct(-value, country_code)) AS leader
FROM stored_panel
WHERE region <> 'nan'
GROUP BY indicator_id, year, region
