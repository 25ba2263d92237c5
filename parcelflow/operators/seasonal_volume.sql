-- uses: staged_sales
-- Sales per calendar month across all years, peaks ranked.
SELECT month, sales, CAST(rank() OVER (ORDER BY sales DESC) AS INTEGER) AS peak_rank
FROM (SELECT CAST(month(contract_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS sales
      FROM staged_sales WHERE contract_date IS NOT NULL GROUP BY 1)
