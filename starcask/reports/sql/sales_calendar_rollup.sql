-- Sales at every level of the calendar.
SELECT ['month', 'quarter', 'semester', 'year', 'total'][1 + bit_count(grouping(y, s, q, m))]
           AS level,
       y::INTEGER AS year, s::INTEGER AS semester, q::INTEGER AS quarter, m::INTEGER AS month,
       count(*) AS line_count, count(DISTINCT billing_id) AS invoices,
       sum(liters)::DECIMAL(25, 3) AS liters, sum(net_amount) AS net_amount
FROM (SELECT *, coalesce(year(billed_at), 1900) AS y, (month(billed_at) + 5) // 6 AS s,
             quarter(billed_at) AS q, coalesce(month(billed_at), 1) AS m
      FROM discount_billing_lines)
GROUP BY ROLLUP (y, s, q, m)
HAVING count(*) > 0
