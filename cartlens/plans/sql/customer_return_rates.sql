-- Units bought and cancelled or returned per customer, over every line.
SELECT customer_id,
       CAST(coalesce(SUM(quantity) FILTER (WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0), 0) AS BIGINT) AS bought_units,
       CAST(coalesce(-SUM(quantity) FILTER (WHERE starts_with(invoice_no, 'C') AND quantity < 0), 0) AS BIGINT) AS returned_units,
       COUNT(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled_invoices,
       CASE WHEN coalesce(SUM(quantity) FILTER (WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0), 0) <> 0 THEN
         CAST(coalesce(-SUM(quantity) FILTER (WHERE starts_with(invoice_no, 'C') AND quantity < 0), 0) AS DOUBLE)
         / coalesce(SUM(quantity) FILTER (WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0), 0) END AS return_rate
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
