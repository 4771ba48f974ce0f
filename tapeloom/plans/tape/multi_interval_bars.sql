-- Bars of 5, 15 and 60 minutes for every instrument.
-- uses: trades
SELECT
    product,
    expiry,
    file_day,
    interval_minutes,
    time_bucket(to_minutes(interval_minutes), tick_time) + to_minutes(interval_minutes) AS bar_end,
    first(price ORDER BY tick_time, tick_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY tick_time, tick_id) AS close_price,
    sum(volume)::BIGINT AS volume,
    count(*) AS trades
FROM (SELECT *, unnest([5, 15, 60]) AS interval_minutes FROM trades)
GROUP BY ALL
