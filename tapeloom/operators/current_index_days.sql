-- The last-inserted index row of each market and day.
SELECT *
FROM index_store
WHERE trade_day IS NOT NULL
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY market_id, trade_day)
