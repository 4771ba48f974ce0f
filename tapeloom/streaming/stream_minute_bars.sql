-- The bar table once the whole tape has arrived.
-- uses: minute_bars
SELECT * FROM minute_bars
