-- The fact rows and revenue on each unknown member or null key.
SELECT source_system, gap, count(*) FILTER (has_gap) AS line_count,
       line_count / count(*) AS line_share, sum(net_amount) FILTER (has_gap) AS net_amount
FROM (SELECT source_system, net_amount,
             unnest(['customer', 'employee', 'product', 'date', 'age_band']) AS gap,
             unnest([customer_sk = -1, employee_sk = -1, product_id IS NULL,
                     date_sk = '1900-01-01', age_band_sk IS NULL]) AS has_gap
      FROM sales_fact_rows)
GROUP BY source_system, gap
