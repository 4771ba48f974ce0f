-- Each instrument's daily volume by the direction of the last price change.
-- uses: trades
WITH moves AS (
    SELECT *, nullif(sign(price - lag(price) OVER in_order), 0) AS step
    FROM trades
    WINDOW in_order AS (PARTITION BY product, expiry, file_day ORDER BY tick_time, tick_id)
),
sided AS (
    SELECT *, last_value(step IGNORE NULLS) OVER in_order AS side
    FROM moves
    WINDOW in_order AS (PARTITION BY product, expiry, file_day ORDER BY tick_time, tick_id)
)
SELECT
    product,
    expiry,
    file_day,
    sum(if(side = 1, volume, 0))::BIGINT AS buy_volume,
    sum(if(side = -1, volume, 0))::BIGINT AS sell_volume,
    sum(if(side IS NULL, volume, 0))::BIGINT AS unsigned_volume,
    (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM sided
GROUP BY product, expiry, file_day
