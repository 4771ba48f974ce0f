-- Each investor type's net index futures position in full-size lots, and its change.
-- uses: current_entries
WITH sizes (name, size) AS (
    VALUES ('臺股期貨', 1.00), ('小型臺指期貨', 0.25), ('微型臺指期貨', 0.05)
),
kept AS (
    SELECT DISTINCT ON (doc_id, name, investor) *
    FROM current_entries
    JOIN sizes ON name = replace(product, '台', '臺')
    WHERE investor IS NOT NULL AND net_oi_lots IS NOT NULL
    ORDER BY entry_no DESC
),
positions AS (
    SELECT
        market_id,
        trade_day,
        investor,
        count(*)::INT AS products,
        sum(net_oi_lots * size)::DECIMAL(24, 2) AS net_lots
    FROM kept
    GROUP BY ALL
)
SELECT
    *,
    lag(trade_day) OVER reports AS previous_day,
    (net_lots - lag(net_lots) OVER reports)::DECIMAL(24, 2) AS net_change
FROM positions
WINDOW reports AS (PARTITION BY market_id, investor ORDER BY trade_day)
