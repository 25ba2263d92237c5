-- uses: staged_sales, distinct_locations
-- Location key: MD5 of postcode, suburb and council joined by '-', NULL as a sentinel.
SELECT postcode, suburb, lga_code,
       md5(concat_ws('-', coalesce(postcode, '_dbt_utils_surrogate_key_null_'),
                     coalesce(suburb, '_dbt_utils_surrogate_key_null_'),
                     coalesce(lga_code, '_dbt_utils_surrogate_key_null_'))) AS location_id
FROM distinct_locations
