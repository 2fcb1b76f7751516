-- Lifetime-value rates and total lifetime value within every country.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
),
cust AS (SELECT country, customer_id, COUNT(*) AS num_transactions, CAST(coalesce(SUM(amount), 0) AS DOUBLE) AS spent_money
         FROM cleaned WHERE customer_id IS NOT NULL GROUP BY 1, 2),
rates AS (SELECT country, COUNT(*) AS customer_count, CAST(SUM(num_transactions) AS DOUBLE) / COUNT(*) AS purchase_frequency,
                 CAST(COUNT(*) FILTER (WHERE num_transactions > 1) AS DOUBLE) / COUNT(*) AS repeat_rate FROM cust GROUP BY country),
v AS (SELECT cust.country, CASE WHEN 1 - repeat_rate <> 0 THEN (spent_money / num_transactions * purchase_frequency) / (1 - repeat_rate) END * (0.05 * spent_money) AS cltv
      FROM cust JOIN rates USING (country))
SELECT r.country, r.customer_count, r.purchase_frequency, r.repeat_rate, 1 - r.repeat_rate AS churn_rate,
       CASE WHEN 1 - r.repeat_rate <> 0 THEN (SELECT SUM(cltv) FROM v WHERE v.country = r.country) END AS total_cltv
FROM rates r
