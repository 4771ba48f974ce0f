-- Long and short open interest of the three investor types, per product and day.
-- uses: current_entries
SELECT
    market_id,
    trade_day,
    replace(product, '台', '臺') AS product,
    (sum(long_oi_lots) FILTER (investor = '外資'))::BIGINT AS foreign_long,
    (sum(short_oi_lots) FILTER (investor = '外資'))::BIGINT AS foreign_short,
    (sum(long_oi_lots) FILTER (investor = '投信'))::BIGINT AS trust_long,
    (sum(short_oi_lots) FILTER (investor = '投信'))::BIGINT AS trust_short,
    (sum(long_oi_lots) FILTER (investor = '自營商'))::BIGINT AS dealer_long,
    (sum(short_oi_lots) FILTER (investor = '自營商'))::BIGINT AS dealer_short
FROM current_entries
WHERE product IS NOT NULL
GROUP BY ALL
