-- The geography dimension.
SELECT 9 + row_number() OVER (ORDER BY zipcode, region, state, city) AS geography_sk, *
FROM (SELECT rtrim(zipcode, ' ') AS zipcode, rtrim(city, ' ') AS city, rtrim(state, ' ') AS state,
             rtrim(region, ' ') AS region
      FROM regions)
