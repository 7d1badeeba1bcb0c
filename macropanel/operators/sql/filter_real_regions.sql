SELECT indicator_id, year, country_code, region, value FROM stored_panel WHERE region <> 'nan'
