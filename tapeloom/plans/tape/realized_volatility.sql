-- Each product's daily volatility from its front-month minute returns.
-- uses: minute_returns
SELECT
    product,
    file_day,
    count(*) AS bars,
    count(minute_return) AS return_count,
    sqrt(sum(minute_return ^ 2)) AS realized_vol,
    max(abs(minute_return)) AS largest_move
FROM minute_returns
GROUP BY ALL
