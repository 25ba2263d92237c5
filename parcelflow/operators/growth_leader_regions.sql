-- uses: staged_sales, dominant_region, top_growth_suburbs
-- How the top-growing unit suburbs split between regions.
SELECT gccsa_name, CAST(count(*) AS BIGINT) AS suburbs, min(growth_rank) AS best_rank,
       avg(growth_pct) AS mean_growth_pct
FROM top_growth_suburbs GROUP BY gccsa_name
