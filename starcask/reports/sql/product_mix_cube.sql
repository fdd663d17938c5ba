-- Each year's sales by every combination of category, package and diet flag.
SELECT *, liters::DOUBLE / nullif(
           max(liters) FILTER (grouped_by = '') OVER (PARTITION BY sale_year), 0) AS liter_share
FROM (SELECT sale_year,
             concat_ws(',', if(grouping(category) = 0, 'category', NULL),
                       if(grouping(package) = 0, 'package', NULL),
                       if(grouping(is_diet) = 0, 'is_diet', NULL)) AS grouped_by,
             category, package, is_diet, count(*) AS line_count,
             sum(liters)::DECIMAL(25, 3) AS liters, sum(net_amount) AS net_amount
      FROM described_sales
      WHERE sale_year IS NOT NULL
      GROUP BY sale_year, CUBE (category, package, is_diet))
