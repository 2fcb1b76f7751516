-- Basket counts and all measures for each named rule, without a threshold.
WITH lines AS (
    SELECT DISTINCT line_id, member_number,
           CAST(try_strptime(purchase_date, '%d-%m-%Y') AS DATE) AS purchase_date,
           item_description AS item
    FROM basket_lines
    WHERE member_number IS NOT NULL AND item_description IS NOT NULL
      AND regexp_full_match(purchase_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(purchase_date, '%d-%m-%Y') IS NOT NULL
),
inc AS (SELECT DISTINCT member_number, purchase_date, item FROM lines),
nb AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT member_number, purchase_date FROM lines)),
ic AS (SELECT item, COUNT(*) AS cnt FROM inc GROUP BY item),
setb AS (SELECT list(item) AS s FROM inc GROUP BY member_number, purchase_date),
pr AS (
    SELECT p.probe_id, CAST((SELECT n FROM nb) AS HUGEINT) AS n,
           CAST((SELECT COUNT(*) FROM setb WHERE list_has_all(s, p.antecedent)) AS HUGEINT) AS a,
           CAST((SELECT COUNT(*) FROM setb WHERE list_has_all(s, p.consequent)) AS HUGEINT) AS c,
           CAST((SELECT COUNT(*) FROM setb WHERE list_has_all(s, list_concat(p.antecedent, p.consequent))) AS HUGEINT) AS j
    FROM pair_probes p
)
SELECT probe_id, CAST(n AS BIGINT) AS basket_count, CAST(a AS BIGINT) AS antecedent_count, CAST(c AS BIGINT) AS consequent_count,
       CAST(j AS BIGINT) AS joint_count,
       CAST(a AS DOUBLE) / CAST(n AS DOUBLE) AS antecedent_support,
       CAST(c AS DOUBLE) / CAST(n AS DOUBLE) AS consequent_support,
       CAST(j AS DOUBLE) / CAST(n AS DOUBLE) AS support,
       CASE WHEN a > 0 THEN CAST(j AS DOUBLE) / CAST(a AS DOUBLE) END AS confidence,
       CASE WHEN a > 0 AND c > 0 THEN (CAST(j AS DOUBLE) * CAST(n AS DOUBLE)) / (CAST(a AS DOUBLE) * CAST(c AS DOUBLE)) END AS lift,
       (CAST(j AS DOUBLE) * CAST(n AS DOUBLE) - CAST(a AS DOUBLE) * CAST(c AS DOUBLE)) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE)) AS leverage,
       CASE WHEN a <= 0 THEN NULL WHEN j = a THEN CAST('Infinity' AS DOUBLE) ELSE (CAST(a AS DOUBLE) * (CAST(n AS DOUBLE) - CAST(c AS DOUBLE))) / (CAST(n AS DOUBLE) * (CAST(a AS DOUBLE) - CAST(j AS DOUBLE))) END AS conviction,
       CASE WHEN a <= 0 OR c <= 0 THEN NULL WHEN greatest(j * (n - a), a * (c - j)) = 0 THEN 0.0 ELSE CAST(j * n - a * c AS DOUBLE) / CAST(greatest(j * (n - a), a * (c - j)) AS DOUBLE) END AS zhangs_metric
FROM pr
