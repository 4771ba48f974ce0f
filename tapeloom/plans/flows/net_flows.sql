-- Each stock's daily net dealing as last loaded, unless that is 0 or unreadable.
WITH typed AS (
    SELECT
        flow_id,
        market_id,
        trade_day,
        regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stock_code,
        try_cast(regexp_extract(
            replace(net_shares, ',', ''), '^[\t-\r\x85\pZ]*([+-]?[0-9]{1,15})[\t-\r\x85\pZ]*$', 1
        ) AS BIGINT) AS net_shares,
        (block_mark IS NOT DISTINCT FROM '*')::INT AS block_trade
    FROM foreign_flows
)
SELECT *, CASE WHEN net_shares > 0 THEN 'buy' ELSE 'sell' END AS side
FROM typed
WHERE stock_code <> ''
QUALIFY flow_id = max(flow_id) OVER (PARTITION BY market_id, trade_day, stock_code)
    AND net_shares <> 0
