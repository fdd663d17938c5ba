-- Each run of days without stock, and the units sold in it.
SELECT s.*, coalesce(sum(quantity), 0)::BIGINT AS quantity_sold
FROM (SELECT product_id, min(stock_date) AS first_day, max(stock_date) AS last_day, count(*) AS days
      FROM stock_daily_balance
      WHERE days_out > 0
      GROUP BY product_id, stock_date - days_out) s
LEFT JOIN unify_billing_lines l
    ON l.product_id = s.product_id AND billed_at::DATE BETWEEN first_day AND last_day
GROUP BY ALL
