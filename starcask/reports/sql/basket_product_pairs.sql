-- How often two products share a basket, and their lift.
WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.n AS baskets_a, b.n AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM held) / (a.n * b.n) AS lift
FROM held a
JOIN held b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
