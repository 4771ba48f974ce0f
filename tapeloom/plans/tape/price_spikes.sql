-- The trades that are more than 1 percent away from the median of three or more neighbours.
-- uses: trades
WITH surrounded AS (
    SELECT
        *,
        list({'at': tick_time, 'paid': exact_price}) OVER (
            PARTITION BY product, expiry, file_day
            ORDER BY tick_time, tick_id
            ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
        ) AS around
    FROM trades
),
sorted AS (
    SELECT
        *,
        list_sort(
            [other.paid FOR other IN around IF abs(epoch(other.at - tick_time)) <= 300]
        ) AS near
    FROM surrounded
),
medians AS (
    SELECT *, near[(len(near) + 1) // 2] + near[len(near) // 2 + 1] AS twice_median
    FROM sorted
    WHERE len(near) >= 3
)
SELECT
    tick_id,
    product,
    expiry,
    file_day,
    tick_time,
    price,
    twice_median / 2 AS median_price,
    len(near)::INT AS neighbours
FROM medians
WHERE abs(exact_price + exact_price - twice_median) * 100 > twice_median
