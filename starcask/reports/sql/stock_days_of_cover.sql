-- Monthly units sold against closing stock.
SELECT product_id, month, coalesce(sum(sold), 0)::BIGINT AS quantity_sold,
       max(held) AS closing_stock,
       if(quantity_sold > 0, closing_stock * day(last_day(month)) / quantity_sold, NULL)
           AS days_of_cover
FROM (SELECT product_id, date_trunc('month', billed_at)::DATE AS month, quantity AS sold
      FROM unify_billing_lines
      UNION ALL BY NAME
      SELECT product_id, month, quantity AS held FROM stock_month_end_snapshot)
WHERE product_id IS NOT NULL AND month IS NOT NULL
GROUP BY product_id, month
