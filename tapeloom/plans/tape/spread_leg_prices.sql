-- The calendar spreads with the day's latest outright prices of their two months.
-- uses: valid_ticks, trades
WITH spreads AS (
    SELECT *, regexp_split_to_array(expiry, '[\t-\r\x85\pZ]*/[\t-\r\x85\pZ]*') AS legs
    FROM valid_ticks
    WHERE len(legs) = 2
),
seconds AS (
    SELECT product, expiry, file_day, tick_time, arg_max(price, tick_id) AS price
    FROM trades
    GROUP BY ALL
)
SELECT
    spread.tick_id,
    spread.product,
    spread.expiry,
    spread.file_day,
    spread.tick_time,
    spread.price AS spread_price,
    near.price AS near_price,
    far.price AS far_price,
    far.price - near.price AS implied_price
FROM spreads AS spread
ASOF LEFT JOIN seconds AS near
    ON near.product = spread.product
    AND near.file_day = spread.file_day
    AND near.expiry = legs[1]
    AND near.tick_time <= spread.tick_time
ASOF LEFT JOIN seconds AS far
    ON far.product = spread.product
    AND far.file_day = spread.file_day
    AND far.expiry = legs[2]
    AND far.tick_time <= spread.tick_time
