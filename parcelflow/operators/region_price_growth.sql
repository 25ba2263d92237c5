-- uses: staged_sales
-- Councils ranked by growth of mean and median price from 2001 to 2024.
WITH s AS (
    SELECT lga_code, CAST(year(contract_date) AS INTEGER) AS year, sale_price
    FROM staged_sales
    WHERE contract_date IS NOT NULL AND sale_price IS NOT NULL AND lga_code IS NOT NULL
), p AS (
    SELECT lga_code,
           avg(sale_price) FILTER (WHERE year = 2001) AS start_mean,
           avg(sale_price) FILTER (WHERE year = 2024) AS end_mean,
           median(sale_price) FILTER (WHERE year = 2001) AS start_median,
           median(sale_price) FILTER (WHERE year = 2024) AS end_median,
           count(*) FILTER (WHERE year = 2001) AS n_start,
           count(*) FILTER (WHERE year = 2024) AS n_end
    FROM s GROUP BY lga_code
), g AS (
    SELECT lga_code, start_mean, end_mean, start_median, end_median,
           CASE WHEN start_mean <> 0 THEN (end_mean - start_mean) / start_mean * 100 END
               AS mean_growth_pct,
           CASE WHEN start_median <> 0 THEN (end_median - start_median) / start_median * 100 END
               AS median_growth_pct
    FROM p WHERE n_start > 0 AND n_end > 0
)
SELECT *, CAST(rank() OVER (ORDER BY median_growth_pct DESC NULLS LAST) AS INTEGER) AS median_rank
FROM g
