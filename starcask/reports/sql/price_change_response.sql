-- Units sold in the four weeks before and after each price change.
SELECT c.product_id, valid_from, old_price, new_price,
       coalesce(sum(quantity) FILTER (billed_at < valid_from), 0)::BIGINT AS quantity_before,
       coalesce(sum(quantity) FILTER (billed_at >= valid_from), 0)::BIGINT AS quantity_after
FROM (SELECT n.product_id, n.valid_from, o.price AS old_price, n.price AS new_price
      FROM price_validity_ranges n
      JOIN price_validity_ranges o ON o.product_id = n.product_id AND o.valid_to = n.valid_from) c
LEFT JOIN unify_billing_lines l
    ON l.product_id = c.product_id
   AND billed_at >= valid_from - INTERVAL 28 DAY AND billed_at < valid_from + INTERVAL 28 DAY
GROUP BY ALL
