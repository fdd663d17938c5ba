-- Each undated invoice with the times of the nearest dated numbers of its system.
WITH invoices AS (
    SELECT 'Sis nuevo' AS source_system, billing_id, min(billed_at) AS billed_at
    FROM billing GROUP BY billing_id
    UNION ALL
    SELECT 'Sis antiguo', billing_id, min(billed_at) FROM billing_legacy GROUP BY billing_id
), dated AS (FROM invoices WHERE billed_at IS NOT NULL AND billing_id IS NOT NULL)
SELECT u.source_system, u.billing_id, p.billed_at AS previous_at, n.billed_at AS next_at,
       coalesce(previous_at, next_at)::DATE AS estimated_date
FROM (FROM invoices WHERE billed_at IS NULL AND billing_id IS NOT NULL) u
ASOF LEFT JOIN dated p ON p.source_system = u.source_system AND u.billing_id > p.billing_id
ASOF LEFT JOIN dated n ON n.source_system = u.source_system AND u.billing_id < n.billing_id
