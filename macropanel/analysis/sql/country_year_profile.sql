SELECT country_code, year, economy, e.region, income_group,
       max(value) FILTER (indicator_id = 'NY.GDP.MKTP.CD') AS gdp,
       max(value) FILTER (indicator_id = 'FP.CPI.TOTL') AS cpi,
       max(value) FILTER (indicator_id = 'SL.UEM.TOTL.ZS') AS unemployment,
       max(value) FILTER (indicator_id = 'TX.VAL.MRCH.XD.WD') AS exports,
       max(value) FILTER (indicator_id = 'NV.IND.TOTL.KD.ZG') AS industrial,
       list_count([gdp, cpi, unemployment, exports, industrial])::INT AS present
FROM stored_panel
JOIN (SELECT DISTINCT * FROM economies WHERE region <> 'nan') e ON code = country_code
GROUP BY country_code, year, economy, e.region, income_group
HAVING present > 0
