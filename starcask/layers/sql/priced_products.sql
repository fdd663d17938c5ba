-- One described row for each listed product that has a price row.
WITH listed AS (
    SELECT DISTINCT ON (id) try_cast(trim(product_id, ' ') AS BIGINT) AS id,
           rtrim(product_name, ' ') AS description, rtrim(package, ' ') AS wording
    FROM products
    WHERE product_id SIMILAR TO ' *\d{1,18} *'
    ORDER BY id, description NULLS LAST, wording NULLS LAST
)
SELECT id AS product_id, description, wording AS package,
       coalesce([kind FOR kind IN ['Cola', 'Beer', 'Soda', 'Juice', 'Energy drink']
                 IF contains(lower(description), lower(kind))][1], description) AS category,
       coalesce(contains(lower(description), 'diet'), false) AS is_diet,
       coalesce([size.value FOR size IN map_entries(
                     MAP {'1 liter': 1, '2 liter': 2, '330': 0.33, '500': 0.5, '670': 0.67})
                 IF contains(lower(wording), size.key)][1], 0)::DECIMAL(4, 3) AS capacity_liters
FROM listed
WHERE id IN (SELECT product_id FROM prices)
