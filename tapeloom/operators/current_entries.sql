-- The entries of the last-inserted open-interest document of each market and day.
-- uses: flatten_open_interest
SELECT *
FROM flatten_open_interest
WHERE doc_id IN (
    SELECT max(doc_id) FROM oi_store WHERE trade_day IS NOT NULL GROUP BY market_id, trade_day
)
