-- Returned against sold units, by year and product.
SELECT sale_year, product_id,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       (-sum(quantity) FILTER (quantity < 0))::BIGINT AS units_returned,
       (-sum(gross_amount::DECIMAL(28, 6)) FILTER (quantity < 0))::DOUBLE AS gross_returned,
       units_returned / nullif(units_sold, 0) AS return_rate, category
FROM described_sales
WHERE product_id IS NOT NULL
GROUP BY sale_year, product_id, category
HAVING units_returned > 0
