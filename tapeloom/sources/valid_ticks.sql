-- The ticks with a product, an expiry, a real time and a price that is a number.
-- uses: typed_ticks
SELECT *, coalesce(lots, 0) AS volume, contains(expiry, '/') AS is_spread
FROM typed_ticks
WHERE product IS NOT NULL AND expiry IS NOT NULL AND tick_time IS NOT NULL AND price IS NOT NULL
