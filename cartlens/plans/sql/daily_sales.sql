-- Sales per calendar day with zero for empty days inside the range.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
),
per_day AS (SELECT CAST(invoice_ts AS DATE) AS day, coalesce(SUM(amount), 0) AS sales FROM cleaned GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day)
SELECT spine.day, CAST(coalesce(per_day.sales, 0) AS DOUBLE) AS daily_sales FROM spine LEFT JOIN per_day USING (day)
