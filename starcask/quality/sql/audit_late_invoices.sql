-- Invoices dated over 30 days before the median of the 25 dated invoices entered before them.
SELECT *, quantile_disc(billed_at, 0.5) OVER earlier AS expected_at,
       (expected_at::DATE - billed_at::DATE)::INT AS days_late
FROM (SELECT 'Sis nuevo' AS source_system, billing_id, min(billed_at) AS billed_at
      FROM billing GROUP BY billing_id
      UNION ALL
      SELECT 'Sis antiguo', billing_id, min(billed_at) FROM billing_legacy GROUP BY billing_id)
WHERE billing_id IS NOT NULL AND billed_at IS NOT NULL
WINDOW earlier AS (
    PARTITION BY source_system ORDER BY billing_id ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
QUALIFY days_late > 30 AND count(*) OVER earlier >= 3
