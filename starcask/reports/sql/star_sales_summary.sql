-- The sales fact by year, the customer's region, age band and product category.
SELECT year(date_sk)::SMALLINT AS sale_year, c.region AS home_region,
       ['Niño', 'Adolescente', 'Adulto joven', 'Adulto', 'consumidores de 66',
        'Adultos mayores'][age_band_sk] AS age_band,
       category, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(liters)::DECIMAL(25, 3) AS liters, sum(gross_amount) AS gross_amount,
       sum(net_amount) AS net_amount
FROM sales_fact_rows
JOIN load_dim_customer c USING (customer_sk)
LEFT JOIN priced_products USING (product_id)
GROUP BY ALL
