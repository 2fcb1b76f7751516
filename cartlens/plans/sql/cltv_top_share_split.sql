-- Lifetime value of the top 20% (all-country count) against all the others.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
),
cust AS (
    SELECT customer_id,
           CAST(floor(epoch(MAX(invoice_ts) - MIN(invoice_ts)) / 86400) AS BIGINT) AS num_days,
           COUNT(*) AS num_transactions, CAST(SUM(quantity) AS BIGINT) AS num_units,
           CAST(coalesce(SUM(amount), 0) AS DOUBLE) AS spent_money
    FROM cleaned WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
    GROUP BY customer_id
),
rates AS (
    SELECT COUNT(*) AS customer_count, CAST(SUM(num_transactions) AS DOUBLE) / COUNT(*) AS purchase_frequency,
           CAST(COUNT(*) FILTER (WHERE num_transactions > 1) AS DOUBLE) / COUNT(*) AS repeat_rate
    FROM cust
),
scored AS (
    SELECT cust.*, spent_money / num_transactions AS avg_order_value, 0.05 * spent_money AS profit_margin,
           CASE WHEN 1 - repeat_rate <> 0 THEN (spent_money / num_transactions * purchase_frequency) / (1 - repeat_rate) END
               AS customer_value
    FROM cust, rates
),
cltv AS (SELECT *, customer_value * profit_margin AS cust_lifetime_value FROM scored),
population AS (
    SELECT COUNT(DISTINCT customer_id) AS customer_count,
           CAST(floor(COUNT(DISTINCT customer_id) * 0.2) AS BIGINT) AS top_share_count
    FROM cleaned WHERE customer_id IS NOT NULL
),
v AS (SELECT cust_lifetime_value AS x, row_number() OVER (ORDER BY cust_lifetime_value DESC, customer_id) AS pos,
            COUNT(*) OVER () AS m FROM cltv WHERE cust_lifetime_value IS NOT NULL)
SELECT p.customer_count AS population_customers, p.top_share_count AS top_k,
       coalesce((SELECT SUM(x) FROM v WHERE pos <= p.top_share_count), 0.0) AS top_sum,
       coalesce((SELECT SUM(x) FROM v WHERE pos > m - (p.customer_count - p.top_share_count)), 0.0) AS others_sum
FROM population p
