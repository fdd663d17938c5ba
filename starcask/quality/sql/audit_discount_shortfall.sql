-- Invoices on which another eligible rule would give more than the winner.
SELECT billing_id, count(*) AS short_lines, max(discount_rate) AS applied_rate,
       max(best) AS best_rate, sum(gross_amount * (best - discount_rate)) AS shortfall
FROM discount_billing_lines
JOIN (SELECT billed_at, invoice_total, max(rate) AS best FROM eligible_discounts GROUP BY ALL)
    USING (billed_at, invoice_total)
WHERE best > discount_rate
GROUP BY billing_id
