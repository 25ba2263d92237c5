-- uses: staged_sales
-- Price change between consecutive sales of one property and unit.
WITH s AS (
    SELECT *,
           lag(contract_date) OVER w AS prev_contract_date,
           lag(sale_price) OVER w AS prev_price,
           row_number() OVER w AS rn
    FROM staged_sales
    WHERE property_id IS NOT NULL AND property_id <> '' AND contract_date IS NOT NULL
      AND sale_price IS NOT NULL
    WINDOW w AS (PARTITION BY property_id, unit_number
                 ORDER BY contract_date, settlement_date NULLS LAST,
                          processed_datetime NULLS LAST, sale_price, unique_row_id)
)
SELECT property_id, unit_number, prev_contract_date, contract_date, prev_price, sale_price,
       CAST(contract_date - prev_contract_date AS INTEGER) AS days_between,
       CASE WHEN prev_price <> 0 THEN (sale_price - prev_price) / prev_price * 100 END AS change_pct
FROM s WHERE rn > 1
