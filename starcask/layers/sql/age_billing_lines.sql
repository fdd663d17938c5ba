-- Each line with the ages of its customer and seller.
SELECT billing_id, billed_at, customer_id, employee_id, product_id, quantity, region, source_system,
       customer_age, employee_age, employee_tenure, age_band
FROM full_sale_lines
