-- The main index future's first 653 front-month trades of each day, in line order.
-- uses: front_month_trades
SELECT
    tick_id,
    file_day,
    expiry,
    tick_time,
    price,
    volume,
    (row_number() OVER (PARTITION BY file_day ORDER BY tick_id))::INT AS row_no
FROM front_month_trades
WHERE product = 'TX'
QUALIFY row_no <= 653
