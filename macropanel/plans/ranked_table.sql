-- mode: shared
-- joins: in place
--
-- Each economy's figure with the yearly and regional means and ranks; aggregates are left out.
--
-- `indicator_rows` cuts a year that is too large for one task into bands of value. `band` rises as
-- the value falls, and equal values share it. `piece` is a task's share of one band. Rows are
-- ranked inside their piece, and each piece adds the rows of the bands ahead of it.
--
-- `indicator_scan` has the same rows before they are shuffled into pieces, so that `totals` are
-- summed where they are read. Keep the two filters alike.
--
-- The hints send the totals to the tasks that hold the ranked rows. Without REBALANCE, Spark may
-- do the opposite and shuffle all rows by a key of the totals, such as the region.
WITH economies AS (
    SELECT * FROM indicator_rows WHERE region <> 'nan'
),
in_piece AS (
    SELECT *,
           rank() OVER (PARTITION BY year, piece, indicator_id
                        ORDER BY value DESC NULLS FIRST) AS place_in_year,
           rank() OVER (PARTITION BY year, piece, indicator_id, region
                        ORDER BY value DESC NULLS FIRST) AS place_in_region
    FROM economies
),
totals AS (
    SELECT indicator_id, year, region, band, piece,
           count(*) AS countries, sum(value) AS total, count(value) AS numbers
    FROM indicator_scan
    WHERE region <> 'nan'
    GROUP BY indicator_id, year, region, band, piece
),
around_piece AS (
    SELECT /*+ REBALANCE */ indicator_id, year, region, piece,
           coalesce(sum(countries) OVER ahead, 0) AS ahead_in_year,
           coalesce(sum(countries) OVER ahead_of_region, 0) AS ahead_in_region,
           try_divide(sum(total) OVER whole_year, sum(numbers) OVER whole_year) AS avg_by_year,
           try_divide(sum(total) OVER whole_region, sum(numbers) OVER whole_region) AS avg_by_region
    FROM totals
    WINDOW whole_year AS (PARTITION BY year, indicator_id),
           whole_region AS (PARTITION BY region, indicator_id),
           ahead AS (PARTITION BY year, indicator_id ORDER BY band
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           ahead_of_region AS (PARTITION BY year, indicator_id, region ORDER BY band
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT /*+ SHUFFLE_HASH(around_piece) */
       indicator_id, year, country_code, country_name, region, value, avg_by_year, avg_by_region,
       ahead_in_year + place_in_year AS rank_by_year,
       ahead_in_region + place_in_region AS rank_by_region
FROM in_piece
JOIN around_piece USING (year, piece, indicator_id, region)
