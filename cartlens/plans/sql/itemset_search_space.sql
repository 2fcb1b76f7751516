-- Number of possible itemsets C(n, k) for k = 0..4 over the distinct items.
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
m AS (SELECT CAST(COUNT(*) AS HUGEINT) AS n FROM ic)
SELECT CAST(k AS INTEGER) AS set_size, CAST(n AS BIGINT) AS item_count,
       CAST(CASE WHEN k > n THEN 0 WHEN k = 0 THEN 1 WHEN k = 1 THEN n WHEN k = 2 THEN n * (n - 1) // 2
                 WHEN k = 3 THEN n * (n - 1) * (n - 2) // 6 ELSE n * (n - 1) * (n - 2) * (n - 3) // 24 END AS DECIMAL(38, 0)) AS possible_itemsets
FROM m, (VALUES (0), (1), (2), (3), (4)) AS s(k)
