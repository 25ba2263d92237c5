-- uses: staged_sales
-- One profile row of null and classification-mismatch counts.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(property_id IS NULL) AS BIGINT) AS null_property_id,
       CAST(count_if(sale_price IS NULL) AS BIGINT) AS null_sale_price,
       CAST(count_if(property_type IS NULL) AS BIGINT) AS null_property_type,
       CAST(count_if(unit_number IS NOT NULL AND property_type <> 'UNIT/APARTMENT') AS BIGINT)
           AS section_mismatch,
       CAST(count_if(regexp_matches(street_number, '[0-9]+[ \t\n\f\r]?[A-Z]')
                     AND property_type <> 'Townhouse') AS BIGINT) AS townhouse_mismatch,
       CAST(count_if(property_category = 'V' AND property_type <> 'Vacant Land') AS BIGINT)
           AS vacantland_mismatch
FROM staged_sales
