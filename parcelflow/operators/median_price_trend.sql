-- uses: staged_sales, dominant_region, regional_sales
-- Exact median price per year, property type and region.
SELECT year, property_type, gccsa_name, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(sale_price) AS BIGINT) AS priced, median(sale_price) AS median_price
FROM regional_sales GROUP BY year, property_type, gccsa_name
