-- The front-month bars, each shifted by the gaps of all later rolls.
-- uses: front_month_bars, front_month_rolls
WITH shifted AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(gap), 0)
            FROM front_month_rolls AS roll
            WHERE roll.product = bar.product AND roll.file_day > bar.file_day
        ) AS shift
    FROM front_month_bars AS bar
)
SELECT
    product,
    file_day,
    bar_end,
    expiry,
    open_price + shift AS open_price,
    high_price + shift AS high_price,
    low_price + shift AS low_price,
    close_price + shift AS close_price,
    shifted.close_price AS raw_close
FROM shifted
