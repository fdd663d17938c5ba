-- The discounted lines with their year and their product's attributes.
SELECT *, year(billed_at)::INTEGER AS sale_year
FROM discount_billing_lines
LEFT JOIN priced_products USING (product_id)
