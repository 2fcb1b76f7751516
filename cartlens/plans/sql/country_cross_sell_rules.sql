-- Cross-selling product rules mined separately per country (100+ invoices).
WITH cleaned AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(38, 4)) AS amount
    FROM invoice_lines
    WHERE (unit_price > 0 OR unit_price IS NULL) AND (quantity > 0 OR quantity IS NULL)
),
inc AS (SELECT DISTINCT country, invoice_no, stock_code AS item FROM cleaned WHERE regexp_matches(stock_code, '^[0-9]')),
nb AS (SELECT country, COUNT(DISTINCT invoice_no) AS n FROM inc GROUP BY country),
ic AS (SELECT country, item, COUNT(*) AS cnt FROM inc GROUP BY country, item),
pc AS (SELECT x.country, x.item AS i1, y.item AS i2, COUNT(*) AS cnt FROM inc x JOIN inc y
       ON x.country = y.country AND x.invoice_no = y.invoice_no AND x.item < y.item GROUP BY ALL),
fp AS (SELECT pc.* FROM pc JOIN nb ON nb.country = pc.country WHERE pc.cnt * 10000 >= 15 * nb.n),
d AS (SELECT country, i1 AS ant, i2 AS con, cnt AS j FROM fp UNION ALL SELECT country, i2, i1, cnt FROM fp),
r AS (SELECT d.country, d.ant, d.con, CAST(nb.n AS HUGEINT) AS n, CAST(a.cnt AS HUGEINT) AS a, CAST(c.cnt AS HUGEINT) AS c, CAST(d.j AS HUGEINT) AS j
      FROM d JOIN ic a ON a.country = d.country AND a.item = d.ant JOIN ic c ON c.country = d.country AND c.item = d.con JOIN nb ON nb.country = d.country)
SELECT country, [ant] AS antecedent, [con] AS consequent,
       CAST(a AS DOUBLE) / CAST(n AS DOUBLE) AS antecedent_support,
       CAST(c AS DOUBLE) / CAST(n AS DOUBLE) AS consequent_support,
       CAST(j AS DOUBLE) / CAST(n AS DOUBLE) AS support,
       CASE WHEN a > 0 THEN CAST(j AS DOUBLE) / CAST(a AS DOUBLE) END AS confidence,
       CASE WHEN a > 0 AND c > 0 THEN (CAST(j AS DOUBLE) * CAST(n AS DOUBLE)) / (CAST(a AS DOUBLE) * CAST(c AS DOUBLE)) END AS lift,
       (CAST(j AS DOUBLE) * CAST(n AS DOUBLE) - CAST(a AS DOUBLE) * CAST(c AS DOUBLE)) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE)) AS leverage,
       CASE WHEN a <= 0 THEN NULL WHEN j = a THEN CAST('Infinity' AS DOUBLE) ELSE (CAST(a AS DOUBLE) * (CAST(n AS DOUBLE) - CAST(c AS DOUBLE))) / (CAST(n AS DOUBLE) * (CAST(a AS DOUBLE) - CAST(j AS DOUBLE))) END AS conviction,
       CASE WHEN a <= 0 OR c <= 0 THEN NULL WHEN greatest(j * (n - a), a * (c - j)) = 0 THEN 0.0 ELSE CAST(j * n - a * c AS DOUBLE) / CAST(greatest(j * (n - a), a * (c - j)) AS DOUBLE) END AS zhangs_metric
FROM r
WHERE j * n >= a * c AND a * 500 > n AND c * 500 > n
  AND greatest(j * (n - a), a * (c - j)) > 0
  AND 5 * (j * n - a * c) > greatest(j * (n - a), a * (c - j)) AND n >= 100
