-- uses: staged_sales
-- Exact median price per year and zoning.
SELECT CAST(year(contract_date) AS INTEGER) AS year, zoning, CAST(count(*) AS BIGINT) AS sales,
       median(sale_price) AS median_price
FROM staged_sales WHERE contract_date IS NOT NULL GROUP BY ALL
