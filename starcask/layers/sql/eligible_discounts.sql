-- Every rule that is eligible for a time of sale and an invoice total. Precedence 1 wins.
SELECT billed_at, invoice_total, discount_id, coalesce(percentage, 0) / 100 AS rate,
       row_number() OVER (PARTITION BY billed_at, invoice_total
                          ORDER BY total_billing DESC, rate DESC, discount_id) AS precedence
FROM (SELECT DISTINCT billed_at, invoice_total FROM totalled_lines)
JOIN discounts ON billed_at BETWEEN valid_from AND coalesce(valid_until, 'infinity')
              AND invoice_total >= total_billing
