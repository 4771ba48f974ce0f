-- The front-month bars with their log return from the bar exactly one minute earlier.
-- uses: front_month_bars
SELECT bar.*, ln(bar.close_price / earlier.close_price) AS minute_return
FROM front_month_bars AS bar
LEFT JOIN front_month_bars AS earlier
    ON earlier.product = bar.product
    AND earlier.file_day = bar.file_day
    AND earlier.bar_end = bar.bar_end - INTERVAL 1 MINUTE
