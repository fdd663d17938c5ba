-- The five products with the most liters in each region and year.
SELECT region, sale_year,
       (row_number() OVER (PARTITION BY region, sale_year
                           ORDER BY sum(liters) DESC, product_id))::INTEGER AS position,
       product_id, description, package, sum(quantity)::BIGINT AS quantity,
       sum(liters)::DECIMAL(25, 3) AS liters
FROM described_sales
WHERE sale_year IS NOT NULL AND product_id IS NOT NULL AND liters IS NOT NULL
GROUP BY region, sale_year, product_id, description, package
QUALIFY position <= 5
