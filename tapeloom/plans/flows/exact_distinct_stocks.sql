-- The exact number of stocks net bought per day, per week and overall.
-- uses: net_flows
WITH bought AS (
    SELECT trade_day, (market_id, stock_code) AS stock FROM net_flows WHERE side = 'buy'
),
periods AS (
    SELECT 'day' AS period_kind, trade_day AS period_start, stock FROM bought
    UNION ALL
    SELECT 'week', date_trunc('week', trade_day)::DATE, stock FROM bought
    UNION ALL
    SELECT 'all', min(trade_day) OVER (), stock FROM bought
)
SELECT period_kind, period_start, count(*) AS buy_rows, count(DISTINCT stock) AS stocks
FROM periods
GROUP BY ALL
