-- uses: staged_sales, dominant_region, distinct_locations, location_surrogate_key, build_dim_location, dim_dates
-- One row per model with its kind and row count.
SELECT 'staged_sales' AS model, 'view' AS kind, CAST(count(*) AS BIGINT) AS row_count
FROM staged_sales
UNION ALL SELECT 'dim_dates', 'table', CAST(count(*) AS BIGINT) FROM dim_dates
UNION ALL SELECT 'dim_location', 'table', CAST(count(*) AS BIGINT) FROM build_dim_location
