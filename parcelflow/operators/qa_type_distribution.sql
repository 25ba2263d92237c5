-- uses: staged_sales
-- Staged sales per property type.
SELECT property_type, CAST(count(*) AS BIGINT) AS total_rows
FROM staged_sales GROUP BY property_type
