-- uses: staged_sales
-- Staged fingerprints on more than one row.
SELECT unique_row_id, CAST(count(*) AS BIGINT) AS n FROM staged_sales
WHERE unique_row_id IS NOT NULL GROUP BY unique_row_id HAVING count(*) > 1
