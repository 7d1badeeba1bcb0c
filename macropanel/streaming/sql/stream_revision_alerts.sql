WITH
-- include operators._cleaned
SELECT * FROM releases WHERE abs(last_value - first_value) > 0.05 * abs(first_value) + 1e-9
