-- The valid ticks that are no spreads and have a price above 0.
-- uses: valid_ticks
SELECT tick_id, product, expiry, file_day, tick_time, price, exact_price, volume
FROM valid_ticks
WHERE NOT is_spread AND price > 0
