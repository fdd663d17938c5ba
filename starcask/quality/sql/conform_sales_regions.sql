-- Each spelling of a sales region, with the region file's most common spelling of it.
SELECT region,
       (SELECT trim(r.region, ' ') FROM regions r
        WHERE lower(trim(r.region, ' ')) = nullif(lower(trim(used.region, ' ')), '')
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS conformed_region,
       line_count
FROM (SELECT region, count(*) AS line_count FROM unify_billing_lines GROUP BY region) used
