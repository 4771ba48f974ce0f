-- The main index future's front-month bars on an unbroken grid of minutes.
-- uses: front_month_bars
WITH grid AS (
    SELECT
        product,
        file_day,
        unnest(generate_series(min(bar_end), max(bar_end), INTERVAL 1 MINUTE)) AS bar_end
    FROM front_month_bars
    WHERE product = 'TX'
    GROUP BY product, file_day
)
SELECT
    file_day,
    bar_end - INTERVAL 1 MINUTE AS bar_start,
    open_price,
    high_price,
    low_price,
    close_price,
    coalesce(trades, 0) AS trades
FROM grid
LEFT JOIN front_month_bars USING (product, file_day, bar_end)
