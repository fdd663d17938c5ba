-- Each line with the latest price at or before its sale; the latest of all if it is undated.
SELECT l.*, p.valid_from AS price_from, p.price AS unit_price, quantity * p.price AS gross_amount
FROM unify_billing_lines l
ASOF LEFT JOIN price_validity_ranges p
    ON l.product_id = p.product_id AND coalesce(billed_at, TIMESTAMP '9999-12-31') >= p.valid_from
