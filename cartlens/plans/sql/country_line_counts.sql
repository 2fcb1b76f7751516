-- The ten countries with the most cleaned lines.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
)
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, country) AS INTEGER) AS country_rank, country, COUNT(*) AS line_count
FROM cleaned GROUP BY country ORDER BY line_count DESC, country LIMIT 10
