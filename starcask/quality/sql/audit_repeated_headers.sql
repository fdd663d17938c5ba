-- Current invoices with several headers, and the revenue that the extra ones add.
SELECT *, gross_amount * (headers - 1) / headers AS excess_gross
FROM (SELECT billing_id, count(*) AS headers, count(DISTINCT b) AS variants FROM billing b
      GROUP BY 1)
JOIN (SELECT billing_id, count(*) AS line_count,
             sum(gross_amount::DECIMAL(28, 6))::DOUBLE AS gross_amount
      FROM price_billing_lines
      WHERE source_system = 'Sis nuevo'
      GROUP BY 1) USING (billing_id)
WHERE headers > 1
