-- Returns matched to earlier purchases, one return after another.
WITH RECURSIVE known AS (
    SELECT *, invoice_no LIKE 'C%' AS cancelled FROM invoice_lines WHERE customer_id IS NOT NULL
),
bought AS (SELECT * FROM known WHERE NOT cancelled AND quantity > 0),
returned AS (
    SELECT customer_id, stock_code, invoice_no, invoice_ts, CAST(-SUM(quantity) AS BIGINT) AS units
    FROM known WHERE cancelled AND quantity < 0 GROUP BY ALL
),
numbered AS (
    SELECT r.*, row_number() OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_ts, invoice_no) AS turn,
           CAST((SELECT coalesce(SUM(quantity), 0) FROM bought b WHERE b.customer_id = r.customer_id
                 AND b.stock_code = r.stock_code AND b.invoice_ts <= r.invoice_ts) AS BIGINT) AS available,
           (SELECT MAX(invoice_ts) FROM bought b WHERE b.customer_id = r.customer_id
            AND b.stock_code = r.stock_code AND b.invoice_ts <= r.invoice_ts) AS last_bought_ts
    FROM returned r
),
walk AS (
    SELECT *, least(units, available) AS matched, least(units, available) AS taken FROM numbered WHERE turn = 1
    UNION ALL
    SELECT n.*, least(n.units, n.available - w.taken), w.taken + least(n.units, n.available - w.taken)
    FROM numbered n JOIN walk w
      ON n.customer_id = w.customer_id AND n.stock_code = w.stock_code AND n.turn = w.turn + 1
)
SELECT customer_id, stock_code, invoice_no, invoice_ts, units AS returned_units, matched AS matched_units,
       units - matched AS unmatched_units, last_bought_ts
FROM walk
