-- The sales fact, without the keys whose choice is open: its own, and that of the product row.
SELECT billing_id AS invoice_id, coalesce(customer_sk, -1) AS customer_sk,
       coalesce(employee_sk, -1) AS employee_sk, age_band AS age_band_sk,
       coalesce(billed_at::DATE, DATE '1900-01-01') AS date_sk, l.region, source_system,
       coalesce(COLUMNS(['customer_age', 'employee_age', 'employee_tenure']), 0),
       quantity, liters, unit_price, gross_amount, discount_rate, net_amount,
       coalesce(c.customer_id, -1) AS customer_id, coalesce(e.employee_id, -1) AS employee_id,
       if(price_from <= billed_at, product_id, NULL) AS product_id,
       if(price_from <= billed_at, price_from, NULL) AS product_valid_from
FROM full_sale_lines l
LEFT JOIN load_dim_customer c ON c.customer_id = l.customer_id AND c.is_primary
LEFT JOIN load_dim_employee e ON e.employee_id = l.employee_id AND e.is_primary
