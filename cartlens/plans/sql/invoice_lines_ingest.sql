-- Well-formed invoice lines, repeats kept, with the cancellation flag and the line amount.
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, received_at,
       starts_with(invoice_no, 'C') AS is_cancellation,
       CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
FROM invoice_lines
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL
  AND country IS NOT NULL AND regexp_full_match(invoice_no, '[A-Za-z]?[0-9]+')
