-- Bars of about 500 lots over each instrument's whole history.
-- uses: trades
WITH counted AS (
    SELECT
        *,
        sum(volume) OVER (PARTITION BY product, expiry ORDER BY tick_time, tick_id) - volume AS lots
    FROM trades
)
SELECT
    product,
    expiry,
    (lots // 500 + 1)::BIGINT AS bar_no,
    min(tick_time) AS first_time,
    max(tick_time) AS last_time,
    first(price ORDER BY tick_time, tick_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY tick_time, tick_id) AS close_price,
    sum(volume)::BIGINT AS volume,
    count(*) AS trades
FROM counted
GROUP BY ALL
