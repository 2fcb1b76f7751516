-- Home-country lifetime value counted in distinct orders with a 5% margin rate.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
),
c AS (SELECT customer_id, COUNT(DISTINCT invoice_no) AS num_orders, CAST(coalesce(SUM(amount), 0) AS DOUBLE) AS spent_money
      FROM cleaned WHERE country = 'United Kingdom' AND customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(SUM(num_orders) AS DOUBLE) / COUNT(*) AS pf, 1 - CAST(COUNT(*) FILTER (WHERE num_orders > 1) AS DOUBLE) / COUNT(*) AS churn FROM c)
SELECT customer_id, num_orders, spent_money, spent_money / num_orders AS avg_order_value,
       CASE WHEN churn <> 0 THEN (spent_money / num_orders * pf) / churn * 0.05 END AS cltv
FROM c, r
