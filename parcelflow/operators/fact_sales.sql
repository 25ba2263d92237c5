-- uses: staged_sales
-- One fact row per staged sale with keys to date, location and property.
SELECT unique_row_id, property_id, lga_code,
       CAST(strftime(contract_date, '%Y%m%d') AS BIGINT) AS date_id,
       processed_datetime, contract_date, settlement_date, sale_price, land_area_sqm,
       CASE WHEN postcode IS NOT NULL AND suburb IS NOT NULL THEN
           md5(concat_ws('-', postcode, suburb,
                         coalesce(lga_code, '_dbt_utils_surrogate_key_null_'))) END AS location_id,
       property_type, property_type_flag
FROM staged_sales
