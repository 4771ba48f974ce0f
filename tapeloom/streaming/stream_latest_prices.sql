-- The quote board once the whole tape has arrived.
-- uses: trades
SELECT
    product,
    expiry,
    file_day,
    last(tick_id ORDER BY tick_time, tick_id) AS last_tick_id,
    max(tick_time) AS last_time,
    last(price ORDER BY tick_time, tick_id) AS last_price,
    first(price ORDER BY tick_time, tick_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    sum(volume)::BIGINT AS volume
FROM trades
GROUP BY product, expiry, file_day
QUALIFY file_day = max(file_day) OVER (PARTITION BY product, expiry)
