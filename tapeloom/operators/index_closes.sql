-- The current closes above 0, with the log return since the one before.
-- uses: current_index_days
SELECT
    market_id,
    trade_day,
    close_price,
    ln(
        close_price / lag(close_price) OVER (PARTITION BY market_id ORDER BY trade_day)
    ) AS log_return
FROM current_index_days
WHERE close_price > 0 AND isfinite(close_price)
