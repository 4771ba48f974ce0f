-- The main index future's front-month trades of the day session.
-- uses: front_month_trades
SELECT tick_id, file_day, expiry, tick_time, price, volume
FROM front_month_trades
WHERE product = 'TX' AND tick_time::TIME BETWEEN TIME '08:45:00' AND TIME '13:45:00'
