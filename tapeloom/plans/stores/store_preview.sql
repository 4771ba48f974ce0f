-- The five first-inserted index rows of each market.
SELECT *
FROM index_store
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY doc_id) <= 5
