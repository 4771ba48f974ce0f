-- Trades, lots and money by product and month, with subtotals and a grand total.
-- uses: trades
WITH valued AS (
    SELECT
        *,
        date_trunc('month', file_day)::DATE AS month_start,
        price * volume * point_value AS money
    FROM trades
    LEFT JOIN products USING (product)
)
SELECT
    ['product_month', 'product', 'month', 'total'][
        1 + grouping(product, month_start)
    ] AS level_name,
    product,
    month_start,
    count(*) AS trades,
    sum(volume)::BIGINT AS volume,
    sum(money) AS turnover,
    count(*) - count(money) AS unvalued_trades
FROM valued
GROUP BY CUBE (product, month_start)
HAVING count(*) > 0
