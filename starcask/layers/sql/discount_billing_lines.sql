-- Each totalled line with its winning rule and net amount.
SELECT l.*, discount_id, coalesce(rate, 0) AS discount_rate,
       gross_amount * (1 - discount_rate) AS net_amount
FROM totalled_lines l
LEFT JOIN eligible_discounts d
    ON d.billed_at = l.billed_at AND d.invoice_total = l.invoice_total AND precedence = 1
