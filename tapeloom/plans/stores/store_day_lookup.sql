-- For each requested market and day, the first open-interest document stored.
SELECT DISTINCT ON (request.market_id, request_day)
    request.market_id,
    request_day,
    doc_id IS NOT NULL AS is_stored,
    doc_id,
    len(contracts)::INT AS entry_count
FROM (SELECT DISTINCT market_id, request_day FROM html_payloads WHERE feed = 'fut_oi') AS request
LEFT JOIN oi_store ON oi_store.market_id = request.market_id AND trade_day = request_day
ORDER BY doc_id
