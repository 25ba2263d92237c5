-- uses: staged_sales
-- Versioned attributes per property identifier with validity periods.
WITH ordered AS (
    SELECT *,
           lag(struct_pack(unit_number, street_number, street_name, suburb, postcode, zoning,
                           property_category, land_area_sqm, area_type)) OVER w AS prev,
           struct_pack(unit_number, street_number, street_name, suburb, postcode, zoning,
                       property_category, land_area_sqm, area_type) AS cur
    FROM staged_sales
    WHERE property_id IS NOT NULL AND property_id <> '' AND processed_datetime IS NOT NULL
    WINDOW w AS (PARTITION BY property_id
                 ORDER BY processed_datetime, unique_row_id, unit_number NULLS FIRST,
                          street_number NULLS FIRST, street_name NULLS FIRST,
                          suburb NULLS FIRST, postcode NULLS FIRST, zoning NULLS FIRST,
                          property_category NULLS FIRST, land_area_sqm NULLS FIRST,
                          area_type NULLS FIRST)
), starts AS (
    SELECT * FROM ordered WHERE prev IS NULL OR prev IS DISTINCT FROM cur
)
SELECT property_id,
       CAST(row_number() OVER v AS INTEGER) AS version,
       unit_number, street_number, street_name, suburb, postcode, zoning, property_category,
       land_area_sqm, area_type, processed_datetime AS valid_from,
       lead(processed_datetime) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY property_id ORDER BY processed_datetime, unique_row_id)
