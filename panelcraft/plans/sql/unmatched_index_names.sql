-- Cleaned industry names of landed index records (quantity and price tables, no error
-- envelopes) that match no registry name, with record and response counts.
WITH parsed AS (
    SELECT response_id, table_id,
           CASE WHEN json_type(body::JSON, '$.BEAAPI.Results') = 'ARRAY'
                THEN json_extract(body::JSON, '$.BEAAPI.Results[0]')
                ELSE json_extract(body::JSON, '$.BEAAPI.Results') END AS res
    FROM index_responses
),
records AS (
    SELECT response_id,
           unnest(from_json(json_extract(res, '$.Data'), '[{"IndustrYDescription": "VARCHAR"}]')) AS r
    FROM parsed
    WHERE table_id IN (8, 11)
      AND (json_extract(res, '$.Error') IS NULL OR json_type(json_extract(res, '$.Error')) = 'NULL')
),
named AS (
    SELECT response_id,
           trim(regexp_replace(r.IndustrYDescription, '[\s\x{00a0}\x{2007}\x{202f}]+', ' ', 'g')) AS industry_name
    FROM records
)
SELECT industry_name, count(*) AS records, count(DISTINCT response_id) AS responses
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM industry_lines l WHERE l.industry_name = n.industry_name)
GROUP BY industry_name
