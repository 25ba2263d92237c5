-- uses: staged_sales, dominant_region, regional_sales
-- Yearly summary per region: volume, median and mean price, unit share, median growth.
WITH y AS (
    SELECT year, gccsa_name, CAST(count(*) AS BIGINT) AS sales,
           CAST(count(sale_price) AS BIGINT) AS priced, median(sale_price) AS median_price,
           avg(sale_price) AS mean_price,
           count_if(property_type = 'UNIT/APARTMENT') / count(*) AS unit_share
    FROM regional_sales GROUP BY ALL
)
SELECT y.year, y.gccsa_name, y.sales, y.priced, y.median_price, y.mean_price, y.unit_share,
       CASE WHEN p.median_price <> 0
            THEN (y.median_price - p.median_price) / p.median_price * 100 END AS median_growth_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1 AND p.gccsa_name IS NOT DISTINCT FROM y.gccsa_name
