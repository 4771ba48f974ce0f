-- The correlation of the minute returns of every two products that share ten minutes or more.
-- uses: minute_returns
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS shared_minutes,
    CASE
        WHEN min(a.minute_return) < max(a.minute_return)
            AND min(b.minute_return) < max(b.minute_return)
        THEN corr(a.minute_return, b.minute_return)
    END AS correlation
FROM minute_returns AS a
JOIN minute_returns AS b USING (file_day, bar_end)
WHERE a.product < b.product AND a.minute_return IS NOT NULL AND b.minute_return IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
