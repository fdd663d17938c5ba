-- Active customers by first month and months since.
WITH active AS (
    SELECT customer_id, billed_at,
           date_trunc('month', min(billed_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM unify_billing_lines
    WHERE customer_id IS NOT NULL AND billed_at IS NOT NULL
)
SELECT cohort_month, datediff('month', cohort_month, billed_at)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM active
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY 1)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
