-- The five earliest index rows of each market, with both ends of the range open.
SELECT
    *,
    (row_number() OVER (PARTITION BY market_id ORDER BY trade_day NULLS FIRST, doc_id))::INT AS row_no
FROM index_store
QUALIFY row_no <= 5
