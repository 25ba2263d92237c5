-- uses: staged_sales
-- Year-on-year change of each suburb's median price, and the suburb's median change.
WITH med AS (
    SELECT suburb, CAST(year(contract_date) AS INTEGER) AS year, median(sale_price) AS median_price
    FROM staged_sales
    WHERE contract_date IS NOT NULL AND sale_price IS NOT NULL AND suburb IS NOT NULL
    GROUP BY ALL
), g AS (
    SELECT m.suburb, m.year, m.median_price,
           CASE WHEN p.median_price <> 0
                THEN (m.median_price - p.median_price) / p.median_price * 100 END AS growth_pct
    FROM med m LEFT JOIN med p ON p.suburb = m.suburb AND p.year = m.year - 1
)
SELECT suburb, year, median_price, growth_pct,
       median(growth_pct) OVER (PARTITION BY suburb) AS suburb_median_growth_pct
FROM g
