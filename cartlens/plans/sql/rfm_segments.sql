-- Recency, frequency and monetary scores from 1 to 5 per customer.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
),
k AS (SELECT * FROM cleaned WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id,
             CAST(floor(epoch((SELECT MAX(invoice_ts) FROM k) - MAX(invoice_ts)) / 86400) AS BIGINT) AS recency_days,
             COUNT(DISTINCT invoice_no) AS frequency, CAST(coalesce(SUM(amount), 0) AS DOUBLE) AS monetary
      FROM k GROUP BY customer_id),
n AS (SELECT COUNT(*) AS n FROM c),
s AS (SELECT c.*,
             CAST(1 + floor(5.0 * (SELECT COUNT(*) FROM c d WHERE d.recency_days > c.recency_days) / n) AS INTEGER) AS r_score,
             CAST(1 + floor(5.0 * (SELECT COUNT(*) FROM c d WHERE d.frequency < c.frequency) / n) AS INTEGER) AS f_score,
             CAST(1 + floor(5.0 * (SELECT COUNT(*) FROM c d WHERE d.monetary < c.monetary) / n) AS INTEGER) AS m_score
      FROM c, n)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell FROM s
