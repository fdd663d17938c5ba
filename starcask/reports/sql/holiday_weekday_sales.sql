-- Sales per day, by weekday and holiday.
WITH calendar AS (
    SELECT unnest(generate_series(min(billed_at)::DATE, max(billed_at)::DATE, INTERVAL 1 DAY))::DATE
           AS d
    FROM discount_billing_lines
)
SELECT isodow(d)::INTEGER AS weekday,
       EXISTS (FROM holidays WHERE holiday_date::DATE = d) AS is_holiday,
       count(DISTINCT d) AS days, count(billed_at) AS line_count,
       coalesce(sum(liters), 0)::DECIMAL(25, 3) AS liters,
       coalesce(sum(net_amount), 0) AS net_amount,
       coalesce(sum(net_amount), 0) / count(DISTINCT d) AS net_per_day
FROM calendar
LEFT JOIN discount_billing_lines ON billed_at::DATE = d
GROUP BY 1, 2
