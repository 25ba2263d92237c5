-- uses: staged_sales, dominant_region, regional_sales
-- Yearly median growth of the two in-state regions by property type.
WITH y AS (
    SELECT year, gccsa_name, property_type, median(sale_price) AS median_price
    FROM regional_sales WHERE gccsa_name IN ('Greater Sydney', 'Rest of NSW') GROUP BY ALL
)
SELECT y.year, y.gccsa_name, y.property_type, y.median_price,
       CASE WHEN p.median_price <> 0
            THEN (y.median_price - p.median_price) / p.median_price * 100 END AS growth_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1 AND p.gccsa_name = y.gccsa_name
                     AND p.property_type = y.property_type
