-- Customers by net revenue, classed by cumulative share.
SELECT customer_id, net::DOUBLE AS net_amount, row_number() OVER best_first AS position,
       (sum(net) OVER best_first)::DOUBLE / (sum(net) OVER ())::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (sum(net) OVER best_first - net) < 80 * sum(net) OVER () THEN 'A'
            WHEN 100 * (sum(net) OVER best_first - net) < 95 * sum(net) OVER () THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (SELECT customer_id, sum(net_amount::DECIMAL(28, 6)) AS net
      FROM discount_billing_lines
      GROUP BY customer_id)
WHERE customer_id IS NOT NULL AND net > 0
WINDOW best_first AS (ORDER BY net DESC, customer_id)
