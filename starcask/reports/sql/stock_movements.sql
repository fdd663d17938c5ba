-- Sales between a product's successive month-end readings, and the receipts that they imply.
SELECT p.*, coalesce(sum(l.quantity), 0)::BIGINT AS quantity_sold,
       quantity_sold + closing_stock - opening_stock AS implied_receipts
FROM (SELECT b.product_id, a.read_at AS opened_at, b.read_at AS closed_at,
             a.quantity AS opening_stock, b.quantity AS closing_stock
      FROM stock_month_end_snapshot b
      ASOF JOIN stock_month_end_snapshot a ON a.product_id = b.product_id AND a.month < b.month) p
LEFT JOIN unify_billing_lines l
    ON l.product_id = p.product_id AND billed_at >= opened_at AND billed_at < closed_at
GROUP BY p.product_id, opened_at, closed_at, opening_stock, closing_stock
