-- The distinct field lists of each JSON feed.
-- uses: envelopes
SELECT
    feed,
    fields AS field_names,
    count(*) AS payloads,
    count(DISTINCT market_id) AS markets,
    min(request_day) AS first_day,
    max(request_day) AS last_day,
    count(*) FILTER (
        len(list_filter(data, lambda cells: len(cells) <> len(fields))) > 0
    ) AS ragged_payloads,
    count(*) = max(count(*)) OVER (PARTITION BY feed) AS is_usual
FROM envelopes
WHERE fields IS NOT NULL
GROUP BY feed, fields
