-- Every line of the tape once, with blank and malformed fields as nulls.
WITH trimmed AS (
    SELECT DISTINCT
        tick_id,
        file_day,
        received_at,
        nullif(regexp_replace(
            COLUMNS(['trade_date', 'product', 'expiry', 'trade_time', 'price', 'quantity']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ), '') AS "\0"
    FROM ticks
),
checked AS (
    SELECT
        *,
        CASE
            WHEN trade_date SIMILAR TO '[0-9]{8}' AND trade_date >= '0001'
                AND trade_time SIMILAR TO '[0-9]{1,6}'
            THEN trade_date || lpad(trade_time, 6, '0')
        END AS digits,
        CASE WHEN price SIMILAR TO '[+-]?[0-9]{1,15}(\.[0-9]+)?' THEN price END AS number
    FROM trimmed
)
SELECT
    tick_id,
    file_day,
    received_at,
    product,
    expiry,
    try_strptime(digits, '%Y%m%d%H%M%S') AS tick_time,
    number::DOUBLE AS price,
    number::DECIMAL(31, 16) AS exact_price,
    CASE WHEN quantity SIMILAR TO '[0-9]{1,9}' THEN quantity::BIGINT END AS lots
FROM checked
