-- uses: dedup_exact
-- The newest version of each sale.
SELECT * FROM dedup_exact
QUALIFY row_number() OVER (
    PARTITION BY property_id, section_no, street_no, locality, contract_date, settlement_date
    ORDER BY processed_datetime DESC NULLS LAST, sale_price DESC NULLS LAST,
             street_name DESC NULLS LAST) = 1
