-- Revenue, units, invoices and customers per product, ranked by revenue.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
),
p AS (SELECT stock_code, CAST(coalesce(SUM(amount), 0) AS DOUBLE) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units,
             COUNT(DISTINCT invoice_no) AS invoices, COUNT(DISTINCT customer_id) AS customers FROM cleaned GROUP BY stock_code)
SELECT stock_code, revenue, units, invoices, customers, CAST(rank() OVER (ORDER BY revenue DESC) AS BIGINT) AS revenue_rank FROM p
