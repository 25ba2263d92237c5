-- uses: staged_sales, dominant_region, regional_sales
-- Count and share of each property type per year and region.
SELECT year, gccsa_name, property_type, sales,
       sales / sum(sales) OVER (PARTITION BY year, gccsa_name) AS share
FROM (SELECT year, gccsa_name, property_type, CAST(count(*) AS BIGINT) AS sales
      FROM regional_sales GROUP BY ALL)
