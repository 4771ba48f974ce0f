-- The main index future's front-month trades at 23538.
-- uses: front_month_trades
SELECT tick_id, file_day, expiry, tick_time, price, volume
FROM front_month_trades
WHERE product = 'TX' AND price = 23538
