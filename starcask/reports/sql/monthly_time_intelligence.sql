-- Monthly net revenue per region, with running and prior-year figures.
WITH sold AS (
    SELECT region, date_trunc('month', billed_at)::DATE AS m, sum(net_amount::DECIMAL(28, 6)) AS net
    FROM discount_billing_lines
    WHERE billed_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month, min(m) AS start
    FROM sold
)
SELECT region, month,
       coalesce(sum(net) FILTER (m = month), 0)::DOUBLE AS net_amount,
       coalesce(sum(net) FILTER (m <= month AND year(m) = year(month)), 0)::DOUBLE AS year_to_date,
       coalesce(sum(net) FILTER (datediff('month', m, month) BETWEEN 0 AND 11), 0)::DOUBLE
           AS trailing_year,
       if(datediff('month', start, month) < 12, NULL,
          coalesce(sum(net) FILTER (datediff('month', m, month) = 12), 0)::DOUBLE) AS prior_year,
       net_amount / nullif(prior_year, 0) AS prior_year_ratio
FROM sold, calendar
GROUP BY region, month, start
