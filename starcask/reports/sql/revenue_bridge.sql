-- Each category's change in gross revenue from the year before, by cause.
WITH yearly AS (
    SELECT sale_year, category, product_id, sum(quantity) AS units, sum(gross_amount) AS gross,
           gross / units AS price
    FROM described_sales
    WHERE sale_year IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL
    GROUP BY sale_year, category, product_id
)
SELECT coalesce(n.sale_year, o.sale_year + 1) AS sale_year,
       coalesce(n.category, o.category) AS category,
       coalesce(sum(o.gross), 0) AS prior_gross,
       coalesce(sum((n.units - o.units) * o.price), 0) AS volume_effect,
       coalesce(sum((n.price - o.price) * n.units), 0) AS price_effect,
       sum(CASE WHEN o.units IS NULL THEN n.gross WHEN n.units IS NULL THEN -o.gross ELSE 0 END)
           AS range_effect,
       coalesce(sum(n.gross), 0) AS gross_amount
FROM yearly n
FULL JOIN yearly o ON o.product_id = n.product_id AND o.sale_year + 1 = n.sale_year
WHERE coalesce(n.sale_year, o.sale_year + 1)
    IN (SELECT sale_year FROM yearly INTERSECT SELECT sale_year + 1 FROM yearly)
GROUP BY 1, 2
