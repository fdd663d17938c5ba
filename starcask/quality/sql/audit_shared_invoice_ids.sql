-- Invoice numbers of both systems, discounted as one invoice and as two.
WITH lines AS (
    SELECT *, source_system = 'Sis nuevo' AS is_current,
           (sum(gross_amount::DECIMAL(28, 6)) OVER (PARTITION BY billing_id, source_system))::DOUBLE
               AS own_total
    FROM discount_billing_lines
    WHERE billing_id IS NOT NULL
    QUALIFY count(DISTINCT source_system) OVER (PARTITION BY billing_id) = 2
), rated AS (
    SELECT *, coalesce((SELECT max([total_billing, coalesce(percentage, 0)])[2]
                        FROM discounts
                        WHERE billed_at BETWEEN valid_from AND coalesce(valid_until, 'infinity')
                          AND own_total >= total_billing), 0) / 100 AS own_rate
    FROM lines
)
SELECT billing_id,
       count(*) FILTER (is_current) AS current_lines,
       count(*) FILTER (NOT is_current) AS legacy_lines,
       max(own_total) FILTER (is_current) AS current_gross,
       max(own_total) FILTER (NOT is_current) AS legacy_gross,
       sum(net_amount::DECIMAL(28, 6))::DOUBLE AS net_together,
       sum((gross_amount * (1 - own_rate))::DECIMAL(28, 6))::DOUBLE AS net_apart
FROM rated
GROUP BY billing_id
