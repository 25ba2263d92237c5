-- Exact re-issues collapsed: latest processing time, newest non-NULL value per column.
SELECT unique_row_id, lga_code, property_id, processed_datetime, building_name, section_no, street_no, street_name, locality, postcode, land_area_sqm, area_type, contract_date, settlement_date, sale_price, zoning, property_category, property_description
FROM (
    SELECT property_id, section_no, street_no, street_name, locality,
           contract_date, settlement_date, sale_price,
           max(processed_datetime) AS processed_datetime,
           first(unique_row_id ORDER BY processed_datetime DESC NULLS LAST, unique_row_id DESC) FILTER (WHERE unique_row_id IS NOT NULL) AS unique_row_id,
           first(lga_code ORDER BY processed_datetime DESC NULLS LAST, lga_code DESC) FILTER (WHERE lga_code IS NOT NULL) AS lga_code,
           first(building_name ORDER BY processed_datetime DESC NULLS LAST, building_name DESC) FILTER (WHERE building_name IS NOT NULL) AS building_name,
           first(postcode ORDER BY processed_datetime DESC NULLS LAST, postcode DESC) FILTER (WHERE postcode IS NOT NULL) AS postcode,
           first(land_area_sqm ORDER BY processed_datetime DESC NULLS LAST, land_area_sqm DESC) FILTER (WHERE land_area_sqm IS NOT NULL) AS land_area_sqm,
           first(area_type ORDER BY processed_datetime DESC NULLS LAST, area_type DESC) FILTER (WHERE area_type IS NOT NULL) AS area_type,
           first(zoning ORDER BY processed_datetime DESC NULLS LAST, zoning DESC) FILTER (WHERE zoning IS NOT NULL) AS zoning,
           first(property_category ORDER BY processed_datetime DESC NULLS LAST, property_category DESC) FILTER (WHERE property_category IS NOT NULL) AS property_category,
           first(property_description ORDER BY processed_datetime DESC NULLS LAST, property_description DESC) FILTER (WHERE property_description IS NOT NULL) AS property_description
    FROM sale_history
    GROUP BY ALL
)
