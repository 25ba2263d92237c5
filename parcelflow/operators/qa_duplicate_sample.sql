-- uses: qa_duplicate_keys
-- The twenty largest duplicate groups.
SELECT * FROM qa_duplicate_keys
ORDER BY dup_count DESC, property_id ASC NULLS FIRST, contract_date ASC NULLS FIRST
LIMIT 20
