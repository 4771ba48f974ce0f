-- Each day's counts of redelivered, malformed, late and usable lines.
-- uses: typed_ticks, trades
SELECT
    file_day,
    delivered_rows,
    count(*) AS distinct_ticks,
    count(*) FILTER (product IS NULL OR expiry IS NULL) AS blank_keys,
    count(*) FILTER (tick_time IS NULL) AS bad_times,
    count(*) FILTER (price IS NULL) AS bad_prices,
    count(*) FILTER (lots IS NULL) AS bad_quantities,
    count(*) FILTER (contains(expiry, '/')) AS spreads,
    count(*) FILTER (received_at > tick_time + INTERVAL 60 SECOND) AS late_ticks,
    count(*) FILTER (tick_id IN (SELECT tick_id FROM trades)) AS trades
FROM typed_ticks
JOIN (SELECT file_day, count(*) AS delivered_rows FROM ticks GROUP BY ALL) USING (file_day)
GROUP BY ALL
