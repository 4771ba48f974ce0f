-- One bar per instrument, file day and minute with trades, labelled by the minute's end.
-- uses: trades
SELECT
    product,
    expiry,
    file_day,
    date_trunc('minute', tick_time) + INTERVAL 1 MINUTE AS bar_end,
    first(price ORDER BY tick_time, tick_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY tick_time, tick_id) AS close_price,
    sum(volume)::BIGINT AS volume,
    count(*) AS trades
FROM trades
GROUP BY ALL
