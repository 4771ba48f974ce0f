-- Monthly index bars, with the returns since the month just before.
-- uses: current_index_days
WITH days AS (
    SELECT
        market_id,
        trade_day,
        CASE
            WHEN COLUMNS('.*_(price|close)') > 0 AND isfinite(COLUMNS('.*_(price|close)'))
            THEN COLUMNS('.*_(price|close)')
        END AS "\0"
    FROM current_index_days
),
months AS (
    SELECT
        market_id,
        date_trunc('month', trade_day)::DATE AS month_start,
        count(*)::INT AS stored_days,
        arg_min(open_price, trade_day) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        arg_max(close_price, trade_day) AS close_price,
        arg_max(tri_close, trade_day) AS tri_close
    FROM days
    GROUP BY ALL
)
SELECT
    months.*,
    months.close_price / earlier.close_price - 1 AS price_return,
    months.tri_close / earlier.tri_close - 1 AS total_return
FROM months
LEFT JOIN months AS earlier
    ON earlier.market_id = months.market_id
    AND earlier.month_start = months.month_start - INTERVAL 1 MONTH
