-- uses: staged_sales, dominant_region, distinct_locations, location_surrogate_key, build_dim_location, dim_dates
-- The eighteen declared data tests: failures per test and a status by severity.
WITH results AS (
    SELECT 'staged_sales' AS table_name, 'unique_row_id' AS column_name, 'unique' AS test_name,
           (SELECT count(*) FROM (SELECT unique_row_id FROM staged_sales
                                  WHERE unique_row_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures, 'warn' AS severity
    UNION ALL SELECT 'staged_sales', 'unique_row_id', 'not_null',
           (SELECT count(*) FROM staged_sales WHERE unique_row_id IS NULL), 'warn'
    UNION ALL SELECT 'staged_sales', 'property_id', 'not_null',
           (SELECT count(*) FROM staged_sales WHERE property_id IS NULL), 'warn'
    UNION ALL SELECT 'staged_sales', 'sale_price', 'not_null',
           (SELECT count(*) FROM staged_sales WHERE sale_price IS NULL), 'warn'
    UNION ALL SELECT 'staged_sales', 'property_type', 'not_null',
           (SELECT count(*) FROM staged_sales WHERE property_type IS NULL), 'error'
    UNION ALL SELECT 'staged_sales', 'property_type', 'accepted_values',
           (SELECT count(DISTINCT property_type) FROM staged_sales
            WHERE property_type NOT IN ('Unit/Apartment', 'Townhouse', 'House')), 'error'
    UNION ALL SELECT 'dim_dates', 'date_id', 'not_null',
           (SELECT count(*) FROM dim_dates WHERE date_id IS NULL), 'error'
    UNION ALL SELECT 'dim_dates', 'date_id', 'unique',
           (SELECT count(*) FROM (SELECT date_id FROM dim_dates WHERE date_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)), 'error'
    UNION ALL SELECT 'dim_dates', 'full_date', 'not_null',
           (SELECT count(*) FROM dim_dates WHERE full_date IS NULL), 'error'
    UNION ALL SELECT 'dim_location', 'location_id', 'not_null',
           (SELECT count(*) FROM build_dim_location WHERE location_id IS NULL), 'error'
    UNION ALL SELECT 'dim_location', 'location_id', 'unique',
           (SELECT count(*) FROM (SELECT location_id FROM build_dim_location
                                  WHERE location_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)), 'error'
    UNION ALL SELECT 'dim_location', 'postcode', 'not_null',
           (SELECT count(*) FROM build_dim_location WHERE postcode IS NULL), 'error'
    UNION ALL SELECT 'dim_location', 'postcode', 'relationships',
           (SELECT count(*) FROM build_dim_location l WHERE l.postcode IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM staged_sales s WHERE s.postcode = l.postcode)),
           'error'
    UNION ALL SELECT 'dim_location', 'suburb', 'not_null',
           (SELECT count(*) FROM build_dim_location WHERE suburb IS NULL), 'error'
    UNION ALL SELECT 'dim_location', 'lga_code', 'not_null',
           (SELECT count(*) FROM build_dim_location WHERE lga_code IS NULL), 'error'
    UNION ALL SELECT 'dim_location', 'gccsa_code', 'accepted_values',
           (SELECT count(DISTINCT gccsa_code) FROM build_dim_location
            WHERE gccsa_code NOT IN ('1GSYD', '1RNSW')), 'error'
    UNION ALL SELECT 'dim_location', 'gccsa_name', 'accepted_values',
           (SELECT count(DISTINCT gccsa_name) FROM build_dim_location
            WHERE gccsa_name NOT IN ('Greater Sydney', 'Rest of NSW')), 'error'
    UNION ALL SELECT 'postcode_regions', 'postcode', 'not_null',
           (SELECT count(*) FROM postcode_regions WHERE postcode IS NULL), 'error'
)
SELECT table_name, column_name, test_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM results
