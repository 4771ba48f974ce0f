-- The data rows of the envelopes, each with the width of its envelope's widest row.
-- uses: envelopes
SELECT
    * EXCLUDE (data),
    list_max(list_transform(data, lambda cells: len(cells))) AS width,
    generate_subscripts(data, 1)::INT AS row_no,
    unnest(data) AS cells
FROM envelopes
