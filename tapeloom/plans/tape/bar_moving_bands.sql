-- The 20-bar average, deviation bands and channel breakouts of every instrument.
-- uses: minute_bars
SELECT
    product,
    expiry,
    file_day,
    bar_end,
    close_price,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS average_20,
    average_20 + 2 * stddev_pop(close_price) OVER recent AS upper_band,
    average_20 - 2 * stddev_pop(close_price) OVER recent AS lower_band,
    CASE
        WHEN count(*) OVER channel < 20 THEN NULL
        WHEN close_price > max(high_price) OVER channel THEN 1
        WHEN close_price < min(low_price) OVER channel THEN -1
        ELSE 0
    END AS breakout
FROM minute_bars
WINDOW
    recent AS (PARTITION BY product, expiry ORDER BY file_day, bar_end ROWS 19 PRECEDING),
    channel AS (
        PARTITION BY product, expiry
        ORDER BY file_day, bar_end
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
