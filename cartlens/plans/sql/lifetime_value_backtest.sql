-- Later spend of home-country customers by tenths of their earlier lifetime-value order.
WITH cleaned AS (
    SELECT customer_id, invoice_ts, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND quantity > 0
      AND country = 'United Kingdom' AND customer_id IS NOT NULL
),
cut AS (SELECT MAX(invoice_ts) - INTERVAL 91 DAY AS cutoff FROM cleaned),
history AS (
    SELECT customer_id, CAST(coalesce(SUM(amount), 0) AS DOUBLE) AS spent_money, COUNT(*) AS num_transactions
    FROM cleaned, cut WHERE invoice_ts < cutoff GROUP BY customer_id
),
later AS (
    SELECT customer_id, CAST(coalesce(SUM(amount), 0) AS DOUBLE) AS spend
    FROM cleaned, cut WHERE invoice_ts >= cutoff GROUP BY customer_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY spent_money * spent_money / num_transactions DESC, customer_id) AS place,
           COUNT(*) OVER () AS n
    FROM history
),
tenths AS (
    SELECT CAST(1 + 10 * (place - 1) // n AS INTEGER) AS value_decile, COUNT(*) AS customers,
           SUM(spent_money) AS history_spend, COUNT(later.customer_id) AS returning_customers,
           coalesce(SUM(later.spend), 0) AS later_spend
    FROM ranked LEFT JOIN later USING (customer_id) GROUP BY 1
)
SELECT *, later_spend / nullif(SUM(later_spend) OVER (), 0) AS later_share FROM tenths
