-- Whole days from each customer's last purchase to the latest purchase.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
),
k AS (SELECT * FROM cleaned WHERE customer_id IS NOT NULL)
SELECT customer_id, MAX(invoice_ts) AS last_purchase_ts,
       CAST(floor(epoch((SELECT MAX(invoice_ts) FROM k) - MAX(invoice_ts)) / 86400) AS BIGINT) AS recency_days
FROM k GROUP BY customer_id
