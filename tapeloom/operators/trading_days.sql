-- The trading days, numbered in order.
SELECT calendar_day AS trade_day, row_number() OVER (ORDER BY calendar_day) AS day_no
FROM trading_calendar
WHERE is_trading
