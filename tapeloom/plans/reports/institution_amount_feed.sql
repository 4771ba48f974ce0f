-- One row per unit and amount of the answers in which every amount is a whole number.
-- uses: envelope_rows
WITH typed AS (
    SELECT
        *,
        list_transform(cells[2:], lambda cell: try_cast(regexp_extract(
            replace(cell, ',', ''), '^[\t-\r\x85\pZ]*([+-]?[0-9]{1,15})[\t-\r\x85\pZ]*$', 1
        ) AS BIGINT)) AS amounts
    FROM envelope_rows
    WHERE feed = 'inst_amount' AND fields[1] = '單位名稱'
),
accepted AS (
    SELECT *
    FROM typed
    QUALIFY bool_and(len(cells) = len(fields) AND list_count(amounts) = len(amounts))
        OVER (PARTITION BY payload_id)
)
SELECT
    payload_id,
    row_no,
    generate_subscripts(amounts, 1)::INT + 1 AS field_no,
    market_id,
    request_day AS trade_day,
    cells[1] AS unit_name,
    unnest(fields[2:]) AS field_name,
    unnest(amounts) AS amount
FROM accepted
WHERE cells[1] IS DISTINCT FROM '合計'
