-- The twenty items with the highest support.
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
ic AS (SELECT item, COUNT(*) AS cnt FROM inc GROUP BY item)
SELECT item, CAST(cnt AS DOUBLE) / CAST(n AS DOUBLE) AS support FROM ic, nb ORDER BY support DESC, item LIMIT 20
