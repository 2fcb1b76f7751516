-- Frequent itemsets (up to three items) and rules with support >= 0.15%, per threshold.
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
pc AS (
    SELECT x.item AS i1, y.item AS i2, COUNT(*) AS cnt
    FROM inc x JOIN inc y
      ON x.member_number = y.member_number AND x.purchase_date = y.purchase_date AND x.item < y.item
    GROUP BY 1, 2
),
tc AS (
    SELECT x.item AS i1, y.item AS i2, z.item AS i3, COUNT(*) AS cnt
    FROM inc x
    JOIN inc y ON x.member_number = y.member_number AND x.purchase_date = y.purchase_date AND x.item < y.item
    JOIN inc z ON y.member_number = z.member_number AND y.purchase_date = z.purchase_date AND y.item < z.item
    GROUP BY 1, 2, 3
),
allsets AS (
    SELECT [item] AS items, 1 AS k, cnt FROM ic
    UNION ALL SELECT [i1, i2], 2, cnt FROM pc
    UNION ALL SELECT [i1, i2, i3], 3, cnt FROM tc
),
fs AS (SELECT items, k, cnt FROM allsets, nb WHERE cnt * 1000 >= 1 * nb.n),
splits AS (
    SELECT [items[1]] AS ant, [items[2]] AS con, cnt AS j FROM fs WHERE k = 2
    UNION ALL SELECT [items[2]], [items[1]], cnt FROM fs WHERE k = 2
    UNION ALL SELECT [items[1]], [items[2], items[3]], cnt FROM fs WHERE k = 3
    UNION ALL SELECT [items[2]], [items[1], items[3]], cnt FROM fs WHERE k = 3
    UNION ALL SELECT [items[3]], [items[1], items[2]], cnt FROM fs WHERE k = 3
    UNION ALL SELECT [items[1], items[2]], [items[3]], cnt FROM fs WHERE k = 3
    UNION ALL SELECT [items[1], items[3]], [items[2]], cnt FROM fs WHERE k = 3
    UNION ALL SELECT [items[2], items[3]], [items[1]], cnt FROM fs WHERE k = 3
),
r AS (
    SELECT s.ant, s.con, CAST(nb.n AS HUGEINT) AS n, CAST(fa.cnt AS HUGEINT) AS a,
           CAST(fc.cnt AS HUGEINT) AS c, CAST(s.j AS HUGEINT) AS j
    FROM splits s JOIN fs fa ON fa.items = s.ant JOIN fs fc ON fc.items = s.con, nb
)
SELECT t.min_support,
       (SELECT COUNT(*) FROM fs WHERE fs.cnt * t.q >= t.p * (SELECT n FROM nb)) AS itemset_count,
       (SELECT COUNT(*) FROM r WHERE r.j * t.q >= t.p * r.n AND r.j * 10000 >= 15 * r.n) AS rule_count
FROM (VALUES (0.003, 3, 1000), (0.001, 1, 1000)) AS t(min_support, p, q)
