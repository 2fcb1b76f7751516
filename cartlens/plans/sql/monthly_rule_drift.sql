-- Per calendar month, pair rules mined at 0.15% within the month, with the lift of the
-- same rule in the previous month.
WITH lines AS (
    SELECT DISTINCT line_id, member_number,
           CAST(try_strptime(purchase_date, '%d-%m-%Y') AS DATE) AS purchase_date,
           item_description AS item
    FROM basket_lines
    WHERE member_number IS NOT NULL AND item_description IS NOT NULL
      AND regexp_full_match(purchase_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
      AND try_strptime(purchase_date, '%d-%m-%Y') IS NOT NULL
),
inc AS (SELECT DISTINCT CAST(date_trunc('month', purchase_date) AS DATE) AS month, member_number, purchase_date, item FROM lines),
nb AS (SELECT month, COUNT(*) AS n FROM (SELECT DISTINCT month, member_number, purchase_date FROM inc) GROUP BY month),
ic AS (SELECT month, item, COUNT(*) AS cnt FROM inc GROUP BY month, item),
pc AS (
    SELECT x.month, x.item AS i1, y.item AS i2, COUNT(*) AS cnt
    FROM inc x JOIN inc y
      ON x.month = y.month AND x.member_number = y.member_number AND x.purchase_date = y.purchase_date AND x.item < y.item
    GROUP BY 1, 2, 3
),
fp AS (SELECT pc.* FROM pc JOIN nb USING (month) WHERE pc.cnt * 10000 >= 15 * nb.n),
d AS (SELECT month, i1 AS ant, i2 AS con, cnt AS j FROM fp UNION ALL SELECT month, i2, i1, cnt FROM fp),
r AS (
    SELECT d.month, d.ant, d.con, CAST(nb.n AS DOUBLE) AS n, CAST(a.cnt AS DOUBLE) AS a, CAST(c.cnt AS DOUBLE) AS c, CAST(d.j AS DOUBLE) AS j
    FROM d JOIN ic a ON a.month = d.month AND a.item = d.ant JOIN ic c ON c.month = d.month AND c.item = d.con
    JOIN nb ON nb.month = d.month
),
m AS (SELECT month, [ant] AS antecedent, [con] AS consequent, j / n AS support, (j * n) / (a * c) AS lift FROM r)
SELECT cur.month, cur.antecedent, cur.consequent, cur.support, cur.lift, prev.lift AS previous_lift,
       cur.lift - prev.lift AS lift_change
FROM m cur LEFT JOIN m prev
  ON prev.antecedent = cur.antecedent AND prev.consequent = cur.consequent
 AND CAST(prev.month + INTERVAL 1 MONTH AS DATE) = cur.month
