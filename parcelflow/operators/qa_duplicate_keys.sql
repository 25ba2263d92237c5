-- uses: staged_sales
-- (property_id, contract_date) pairs on more than one staged row.
SELECT property_id, contract_date, CAST(count(*) AS BIGINT) AS dup_count
FROM staged_sales GROUP BY property_id, contract_date HAVING count(*) > 1
