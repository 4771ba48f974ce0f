-- Each product's stretches of trading without a pause of more than 300 seconds.
-- uses: trades
WITH marked AS (
    SELECT *, epoch(tick_time - lag(tick_time) OVER in_time) > 300 AS after_silence
    FROM trades
    WINDOW in_time AS (PARTITION BY product ORDER BY tick_time)
),
numbered AS (
    SELECT *, sum(if(after_silence, 1, 0)) OVER (PARTITION BY product ORDER BY tick_time) AS burst
    FROM marked
)
SELECT
    product,
    min(tick_time) AS first_time,
    max(tick_time) AS last_time,
    count(*) AS trades,
    sum(volume)::BIGINT AS volume
FROM numbered
GROUP BY product, burst
