-- What becomes of the billing rows in unification.
WITH details AS (
    SELECT (SELECT count(*) FROM billing b WHERE b.billing_id = d.billing_id) AS headers
    FROM billing_detail d
)
SELECT (SELECT count(*) FROM details) AS detail_rows,
       (SELECT count(*) FROM details WHERE headers = 0) AS orphan_details,
       (SELECT count(*) FROM billing ANTI JOIN billing_detail USING (billing_id)) AS empty_headers,
       (SELECT coalesce(sum(headers - 1), 0)::BIGINT FROM details WHERE headers > 0) AS extra_lines,
       (SELECT count(*) FROM billing_legacy) AS legacy_rows,
       (SELECT count(*) FROM billing_legacy WHERE product_id IS NULL) AS legacy_without_product,
       (SELECT count(product_id) FROM billing_legacy)
           - (SELECT count(*) FROM merged_legacy_lines) AS legacy_merged_away,
       (SELECT count(*) FROM unify_billing_lines) AS unified_lines
