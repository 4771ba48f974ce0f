-- The points of the put/call series whose x is a time in the years 1970 to 9999.
WITH series AS (
    SELECT *, CASE WHEN json_valid(body) THEN body -> '$.put_call_options.data[*]' END AS points
    FROM json_payloads
    WHERE feed = 'put_call' AND http_status BETWEEN 200 AND 299
),
points AS (
    SELECT * EXCLUDE (points), generate_subscripts(points, 1)::INT AS row_no, unnest(points) AS xy
    FROM series
),
numbers AS (
    SELECT
        *,
        CASE WHEN json_type(xy, '$.x') SIMILAR TO 'DOUBLE|U?BIGINT' THEN xy.x::DOUBLE END AS x,
        CASE WHEN json_type(xy, '$.y') SIMILAR TO 'DOUBLE|U?BIGINT' THEN xy.y::DOUBLE END AS y
    FROM points
)
SELECT
    payload_id, row_no, market_id, epoch_ms(floor(x)::BIGINT)::DATE::TEXT AS ratio_date, y AS ratio
FROM numbers
WHERE x >= 0 AND x < epoch_ms(TIMESTAMP '10000-01-01')
