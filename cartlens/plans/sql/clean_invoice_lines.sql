-- Lines with positive price and quantity (null price kept) plus the line amount.
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
)
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, received_at, amount FROM cleaned
