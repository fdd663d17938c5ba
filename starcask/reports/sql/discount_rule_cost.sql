-- How often each rule is eligible and wins, and what it gives away.
SELECT d.discount_id, count(won) AS eligible_lines, count(*) FILTER (won) AS won_lines,
       count(DISTINCT billing_id) FILTER (won) AS won_invoices,
       coalesce(sum(gross_amount) FILTER (won), 0) AS gross_amount,
       coalesce(sum(gross_amount * discount_rate) FILTER (won), 0) AS discount_amount
FROM discounts d
LEFT JOIN (SELECT e.discount_id, precedence = 1 AS won, billing_id, gross_amount, discount_rate
           FROM discount_billing_lines
           JOIN eligible_discounts e USING (billed_at, invoice_total)) USING (discount_id)
GROUP BY d.discount_id
