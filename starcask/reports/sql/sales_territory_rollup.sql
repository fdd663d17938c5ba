-- Sales by customer type and the customer's own place.
SELECT customer_type,
       ['city', 'state', 'region', 'total'][1 + bit_count(grouping(region, state, city))] AS level,
       region, state, city, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
       sum(liters)::DECIMAL(25, 3) AS liters, sum(net_amount) AS net_amount
FROM (SELECT coalesce(customer_type, 'Desconocido') AS customer_type, c.region, state, city,
             l.customer_id, liters, net_amount
      FROM discount_billing_lines l
      LEFT JOIN load_dim_customer c ON c.customer_id = l.customer_id AND is_primary)
GROUP BY customer_type, ROLLUP (region, state, city)
