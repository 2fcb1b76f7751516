-- Itemsets of up to three items held by at least 0.6% of baskets, with a lead item.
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
fs AS (SELECT items, k, cnt FROM allsets, nb WHERE cnt * 1000 >= 6 * nb.n)
SELECT items, CAST(k AS INTEGER) AS item_count, items[1] AS lead_item, cnt AS basket_count, CAST(cnt AS DOUBLE) / CAST(n AS DOUBLE) AS support
FROM fs, nb
