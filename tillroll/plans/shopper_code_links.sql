-- Every pair of plain forms compared place by place.
WITH codes AS (
    SELECT customer_id, sum(n) AS purchases, bool_or(member) AS member,
           translate(replace(customer_id, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM (SELECT customer_id, 1 AS n, false AS member FROM purchases
          UNION ALL SELECT customer_id, 0, true FROM loyalty_members
          UNION ALL SELECT customer_id, 0, false FROM point_redemptions)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
forms AS (SELECT form, sum(purchases) AS purchases, bool_or(member) AS member FROM codes GROUP BY form),
near AS (
    SELECT a.form, count(*) AS others, max(b.form) AS meant, max(b.purchases) > max(a.purchases) AS busier
    FROM forms a JOIN forms b ON length(a.form) = length(b.form) AND hamming(a.form, b.form) = 1
    WHERE NOT a.member
      AND len(list_filter(range(1, length(a.form) + 1), lambda i: a.form[i] <> b.form[i] AND a.form[i] BETWEEN '0' AND '9' AND b.form[i] BETWEEN '0' AND '9')) = 1
    GROUP BY a.form
)
SELECT customer_id, coalesce(meant, form) AS person_code, CASE WHEN meant IS NULL THEN 'spelling' ELSE 'digit' END AS reason
FROM codes LEFT JOIN (SELECT form, meant FROM near WHERE others = 1 AND busier) USING (form)
WHERE customer_id <> coalesce(meant, form)
