-- Lines and quantity after each enrichment, and after a price join that ignores dates.
SELECT stage, line_count, quantity::BIGINT AS quantity,
       line_count / (SELECT nullif(count(*), 0) FROM unify_billing_lines) AS inflation
FROM (
    SELECT 'unified' AS stage, count(*) AS line_count, sum(quantity) AS quantity
    FROM unify_billing_lines
    UNION ALL SELECT 'priced', count(*), sum(quantity) FROM price_billing_lines
    UNION ALL SELECT 'aged', count(*), sum(quantity) FROM age_billing_lines
    UNION ALL SELECT 'discounted', count(*), sum(quantity) FROM discount_billing_lines
    UNION ALL SELECT 'all_versions', count(*), sum(quantity)
    FROM unify_billing_lines LEFT JOIN prices USING (product_id)
)
