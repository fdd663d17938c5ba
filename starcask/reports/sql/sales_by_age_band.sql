-- Sales by the customer's age band and the product's category.
SELECT age_band, category,
       ['Niño', 'Adolescente', 'Adulto joven', 'Adulto', 'consumidores de 66',
        'Adultos mayores'][age_band] AS label,
       count(*) AS line_count, count(DISTINCT customer_id) AS customers,
       avg(customer_age) AS mean_age,
       sum(liters)::DECIMAL(25, 3) AS liters, sum(net_amount) AS net_amount
FROM full_sale_lines
LEFT JOIN priced_products USING (product_id)
GROUP BY age_band, category
