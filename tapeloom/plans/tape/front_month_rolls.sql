-- The days on which a product's front month changed, with the price gap on the day before.
-- uses: monthly_closes
WITH changes AS (
    SELECT
        product,
        file_day,
        lag(file_day) OVER days AS previous_day,
        lag(expiry) OVER days AS old_expiry,
        expiry AS new_expiry,
        lag(close_price) OVER days AS old_close
    FROM monthly_closes
    WHERE is_front_month
    WINDOW days AS (PARTITION BY product ORDER BY file_day)
    QUALIFY old_expiry <> new_expiry
)
SELECT changes.*, close_price AS new_close, close_price - old_close AS gap
FROM changes
LEFT JOIN monthly_closes AS closes
    ON closes.product = changes.product AND closes.file_day = previous_day AND expiry = new_expiry
