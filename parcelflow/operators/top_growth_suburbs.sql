-- uses: staged_sales, dominant_region
-- Top ten suburbs by growth in unit median price from 2001 to 2024, with their region.
WITH s AS (
    SELECT suburb, CAST(year(contract_date) AS INTEGER) AS year, sale_price
    FROM staged_sales
    WHERE property_type = 'UNIT/APARTMENT' AND contract_date IS NOT NULL
      AND sale_price IS NOT NULL AND suburb IS NOT NULL
), m AS (
    SELECT suburb,
           median(sale_price) FILTER (WHERE year = 2001) AS start_median,
           median(sale_price) FILTER (WHERE year = 2024) AS end_median
    FROM s WHERE year IN (2001, 2024) GROUP BY suburb
), g AS (
    SELECT *, (end_median - start_median) / start_median * 100 AS growth_pct
    FROM m WHERE start_median IS NOT NULL AND end_median IS NOT NULL AND start_median > 0
), top AS (
    SELECT *, CAST(row_number() OVER (ORDER BY growth_pct DESC, suburb ASC) AS INTEGER)
                  AS growth_rank
    FROM g QUALIFY growth_rank <= 10
), pc AS (
    SELECT suburb, postcode FROM staged_sales
    WHERE suburb IS NOT NULL AND postcode IS NOT NULL
    GROUP BY suburb, postcode
    QUALIFY row_number() OVER (PARTITION BY suburb ORDER BY count(*) DESC, postcode ASC) = 1
)
SELECT t.growth_rank, t.suburb, t.start_median, t.end_median, t.growth_pct, r.gccsa_name
FROM top t LEFT JOIN pc ON pc.suburb = t.suburb
LEFT JOIN dominant_region r ON r.postcode = pc.postcode
