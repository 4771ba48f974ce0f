-- Each instrument's day and night session.
-- uses: trades
SELECT
    product,
    expiry,
    file_day,
    if(tick_time::TIME BETWEEN TIME '08:45:00' AND TIME '13:45:00', 'day', 'night') AS session_name,
    min(tick_time) AS first_time,
    max(tick_time) AS last_time,
    first(price ORDER BY tick_time, tick_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY tick_time, tick_id) AS close_price,
    sum(volume)::BIGINT AS volume,
    count(*) AS trades,
    sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM trades
GROUP BY ALL
