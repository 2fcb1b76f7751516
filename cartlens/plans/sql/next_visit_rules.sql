-- Rules from an item of one visit to an item of the member's next visit.
WITH inc AS (
    SELECT DISTINCT member_number AS member, CAST(try_strptime(purchase_date, '%d-%m-%Y') AS DATE) AS day, item_description AS item
    FROM basket_lines
    WHERE member_number IS NOT NULL AND item_description IS NOT NULL
      AND regexp_full_match(purchase_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(purchase_date, '%d-%m-%Y') IS NOT NULL
),
baskets AS (SELECT member, day, list(item) AS items FROM inc GROUP BY ALL),
paired AS (SELECT items, lead(items) OVER (PARTITION BY member ORDER BY day) AS next_items FROM baskets),
visits AS (SELECT row_number() OVER () AS id, * FROM paired WHERE next_items IS NOT NULL),
nb AS (SELECT CAST(COUNT(*) AS HUGEINT) AS n FROM visits),
firsts AS (SELECT id, unnest(items) AS ant FROM visits),
seconds AS (SELECT id, unnest(next_items) AS con FROM visits),
ac AS (SELECT ant, CAST(COUNT(*) AS HUGEINT) AS a FROM firsts GROUP BY 1),
cc AS (SELECT con, CAST(COUNT(*) AS HUGEINT) AS c FROM seconds GROUP BY 1),
jc AS (SELECT ant, con, CAST(COUNT(*) AS HUGEINT) AS j FROM firsts JOIN seconds USING (id) GROUP BY 1, 2),
r AS (SELECT * FROM jc JOIN ac USING (ant) JOIN cc USING (con), nb WHERE j * 1000 >= n AND j * n >= a * c)
SELECT [ant] AS antecedent, [con] AS consequent,
       CAST(a AS DOUBLE) / CAST(n AS DOUBLE) AS antecedent_support,
       CAST(c AS DOUBLE) / CAST(n AS DOUBLE) AS consequent_support,
       CAST(j AS DOUBLE) / CAST(n AS DOUBLE) AS support,
       CAST(j AS DOUBLE) / CAST(a AS DOUBLE) AS confidence,
       CAST(j * n AS DOUBLE) / CAST(a * c AS DOUBLE) AS lift,
       CAST(j * n - a * c AS DOUBLE) / CAST(n * n AS DOUBLE) AS leverage,
       CASE WHEN j = a THEN CAST('Infinity' AS DOUBLE) ELSE CAST(a * (n - c) AS DOUBLE) / CAST(n * (a - j) AS DOUBLE) END AS conviction,
       CASE WHEN greatest(j * (n - a), a * (c - j)) = 0 THEN 0.0
            ELSE CAST(j * n - a * c AS DOUBLE) / CAST(greatest(j * (n - a), a * (c - j)) AS DOUBLE) END AS zhangs_metric
FROM r
