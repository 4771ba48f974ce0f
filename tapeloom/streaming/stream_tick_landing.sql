-- The landed table once the whole tape has arrived.
-- uses: valid_ticks
SELECT
    tick_id,
    file_day,
    product,
    expiry,
    tick_time,
    price,
    volume,
    is_spread,
    received_at > tick_time + INTERVAL 60 SECOND AS is_late
FROM valid_ticks
