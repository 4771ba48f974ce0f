-- The last price of each monthly expiry and day.
-- uses: trades
SELECT
    product,
    file_day,
    expiry,
    last(price ORDER BY tick_time, tick_id) AS close_price,
    expiry = min(expiry) OVER (PARTITION BY product, file_day) AS is_front_month
FROM trades
WHERE expiry SIMILAR TO '[0-9]{6}'
GROUP BY product, file_day, expiry
