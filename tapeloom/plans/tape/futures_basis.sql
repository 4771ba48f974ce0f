-- Each product's daily front-month close beside the close of its index.
-- uses: monthly_closes, index_closes
SELECT
    product,
    file_day,
    expiry,
    products.market_id,
    future.close_price AS futures_close,
    spot.close_price AS index_close,
    futures_close - index_close AS basis,
    basis / index_close AS basis_rate
FROM monthly_closes AS future
LEFT JOIN products USING (product)
LEFT JOIN index_closes AS spot ON spot.market_id = products.market_id AND trade_day = file_day
WHERE is_front_month
