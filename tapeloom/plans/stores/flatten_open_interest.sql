-- Every entry of every open-interest document.
SELECT
    doc_id,
    generate_subscripts(contracts, 1)::INT AS entry_no,
    market_id,
    trade_day,
    unnest(contracts, recursive := true)
FROM oi_store
