-- The trades of each product's least monthly expiry of the day.
-- uses: trades
SELECT *
FROM trades
WHERE expiry SIMILAR TO '[0-9]{6}'
QUALIFY expiry = min(expiry) OVER (PARTITION BY product, file_day)
