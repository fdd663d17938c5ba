-- The lengths of the region file's zip codes.
SELECT length(code)::INTEGER AS zip_length, count(*) AS row_count,
       count(DISTINCT code) AS distinct_zipcodes, bool_or(length(code) = 5) IS TRUE AS conforming,
       (SELECT count(zipcode) FROM regions) AS filled_total
FROM (SELECT trim(zipcode, ' ') AS code FROM regions)
GROUP BY 1
