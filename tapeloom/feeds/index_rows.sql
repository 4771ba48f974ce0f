-- The rows of the envelopes in which every date is real and every figure null or a number.
-- uses: envelope_rows
WITH split AS (
    SELECT
        *,
        regexp_extract(
            cells[1],
            '^[\t-\r\x85\pZ]*([0-9]+)/([0-9]+)/([0-9]+)[\t-\r\x85\pZ]*$',
            ['y', 'm', 'd']
        ) AS parts,
        list_transform(cells[2:], lambda cell: regexp_replace(
            replace(cell, ',', ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        )) AS figures
    FROM envelope_rows
),
judged AS (
    SELECT
        *,
        try(make_date(parts.y::INT + 1911, parts.m::INT, parts.d::INT)) AS trade_day,
        list_filter(
            figures, lambda figure: figure NOT SIMILAR TO '[+-]?[0-9]{1,15}(\.[0-9]+)?'
        ) AS bad_figures
    FROM split
)
SELECT feed, width, payload_id, row_no, market_id, trade_day, try(figures::DOUBLE[]) AS numbers
FROM judged
QUALIFY bool_and(coalesce(year(trade_day) <= 9999, false) AND len(bad_figures) = 0)
    OVER (PARTITION BY payload_id)
