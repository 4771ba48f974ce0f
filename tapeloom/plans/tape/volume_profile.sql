-- Each instrument's busiest price of a day, and the prices at 15, 50 and 85 percent of its volume.
-- uses: trades
WITH levels AS (
    SELECT product, expiry, file_day, price, sum(volume) AS lots FROM trades GROUP BY ALL
),
summed AS (
    SELECT *, sum(lots) OVER (one_day ORDER BY price) AS so_far, sum(lots) OVER one_day AS total
    FROM levels
    WINDOW one_day AS (PARTITION BY product, expiry, file_day)
)
SELECT
    product,
    expiry,
    file_day,
    total::BIGINT AS volume,
    count(*) AS price_levels,
    first(price ORDER BY lots DESC, price) AS peak_price,
    max(lots)::BIGINT AS peak_volume,
    min(price) FILTER (100 * so_far >= 15 * total) AS band_low,
    min(price) FILTER (100 * so_far >= 50 * total) AS median_price,
    min(price) FILTER (100 * so_far >= 85 * total) AS band_high
FROM summed
WHERE total > 0
GROUP BY ALL
