-- The full lines of the invoice that is traced by default.
SELECT * FROM full_sale_lines WHERE billing_id = 237022
