-- Count, mean, sample std, min, exact interpolated quartiles and max per stage and column.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
),
staged AS (
    SELECT 'raw' AS stage, CAST(quantity AS DOUBLE) AS quantity, CAST(unit_price AS DOUBLE) AS unit_price,
           CAST(customer_id AS DOUBLE) AS customer_id FROM invoice_lines
    UNION ALL SELECT 'cleaned', CAST(quantity AS DOUBLE), CAST(unit_price AS DOUBLE), CAST(customer_id AS DOUBLE) FROM cleaned
    UNION ALL SELECT 'segment', CAST(quantity AS DOUBLE), CAST(unit_price AS DOUBLE), CAST(customer_id AS DOUBLE)
              FROM cleaned WHERE country = 'United Kingdom'
),
long AS (UNPIVOT staged ON quantity, unit_price, customer_id INTO NAME column_name VALUE value)
SELECT stage, column_name, COUNT(value) AS value_count, AVG(value) AS mean,
       CASE WHEN COUNT(value) >= 2 THEN stddev_samp(value) END AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       MAX(value) AS max
FROM long GROUP BY stage, column_name
