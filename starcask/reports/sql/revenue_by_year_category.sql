-- Sales by year and product category.
SELECT sale_year, category, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(liters)::DECIMAL(25, 3) AS liters, sum(gross_amount) AS gross_amount,
       sum(net_amount) AS net_amount
FROM described_sales
GROUP BY ALL
