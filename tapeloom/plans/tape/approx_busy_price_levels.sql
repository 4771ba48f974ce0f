-- The ten-point price levels that hold at least 1 percent of a product's trades.
-- uses: trades
SELECT
    product,
    floor(price)::BIGINT // 10 * 10 AS price_level,
    count(*) AS estimated_trades,
    (sum(count(*)) OVER (PARTITION BY product))::BIGINT AS product_trades
FROM trades
GROUP BY product, price_level
QUALIFY 100 * estimated_trades >= product_trades
