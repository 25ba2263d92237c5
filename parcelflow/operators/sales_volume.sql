-- uses: staged_sales, dominant_region, regional_sales
-- Sales per quarter, property type and region.
SELECT year, quarter, property_type, gccsa_name, CAST(count(*) AS BIGINT) AS sales
FROM regional_sales GROUP BY year, quarter, property_type, gccsa_name
