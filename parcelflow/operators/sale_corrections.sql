-- Sales issued with different prices: the first and the last one.
SELECT property_id, section_no, street_no, locality, contract_date, settlement_date,
       count(DISTINCT sale_price) AS prices,
       first(sale_price ORDER BY processed_datetime ASC NULLS FIRST, sale_price ASC) AS first_price,
       first(sale_price ORDER BY processed_datetime DESC NULLS LAST, sale_price DESC) AS last_price,
       CASE WHEN first_price <> 0 THEN (last_price - first_price) / first_price * 100 END AS change_pct
FROM sale_history
WHERE sale_price IS NOT NULL
GROUP BY property_id, section_no, street_no, locality, contract_date, settlement_date
HAVING count(DISTINCT sale_price) > 1
