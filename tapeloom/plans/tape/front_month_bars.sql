-- The minute bars of each product's least monthly expiry of the day.
-- uses: minute_bars
SELECT product, file_day, bar_end, * EXCLUDE (product, file_day, bar_end)
FROM minute_bars
WHERE expiry SIMILAR TO '[0-9]{6}'
QUALIFY expiry = min(expiry) OVER (PARTITION BY product, file_day)
