-- uses: staged_sales
-- Count and share of each classification-conflict flag.
SELECT property_type_flag, sales, sales / sum(sales) OVER () AS share
FROM (SELECT property_type_flag, CAST(count(*) AS BIGINT) AS sales
      FROM staged_sales GROUP BY property_type_flag)
