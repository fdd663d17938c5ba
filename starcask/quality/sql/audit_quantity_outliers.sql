-- Lines with over 100 times the median quantity of their product.
SELECT l.* EXCLUDE (price_from, unit_price, gross_amount), usual_quantity, gross_amount
FROM price_billing_lines l
JOIN (SELECT product_id, median(quantity)::DOUBLE AS usual_quantity
      FROM (SELECT product_id, quantity FROM billing_detail
            UNION ALL
            SELECT product_id, quantity FROM billing_legacy)
      WHERE quantity > 0 GROUP BY product_id) u ON u.product_id = l.product_id
WHERE abs(quantity) > 100 * usual_quantity
