-- Daily return, 20-day average, running peak and drawdown of each index.
-- uses: index_closes
WITH peaks AS (
    SELECT
        market_id,
        trade_day,
        close_price,
        close_price / lag(close_price) OVER history - 1 AS daily_return,
        CASE
            WHEN row_number() OVER history >= 20
            THEN avg(close_price) OVER (history ROWS 19 PRECEDING)
        END AS average_20,
        max(close_price) OVER history AS peak_close
    FROM index_closes
    WINDOW history AS (PARTITION BY market_id ORDER BY trade_day)
)
SELECT
    *,
    min(trade_day) OVER (PARTITION BY market_id, peak_close) AS peak_day,
    1 - close_price / peak_close AS drawdown
FROM peaks
