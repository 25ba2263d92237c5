-- uses: staged_sales
-- Staged property types outside the declared list.
SELECT property_type AS value, CAST(count(*) AS BIGINT) AS n FROM staged_sales
WHERE property_type IS NOT NULL
  AND property_type NOT IN ('Unit/Apartment', 'Townhouse', 'House')
GROUP BY property_type
