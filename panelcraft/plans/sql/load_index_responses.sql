-- Typed level rows of landed index-service responses, names resolved to registry lines.
WITH parsed AS (
    SELECT response_id, table_id, fetched_at,
           CASE WHEN json_type(body::JSON, '$.BEAAPI.Results') = 'ARRAY'
                THEN json_extract(body::JSON, '$.BEAAPI.Results[0]')
                ELSE json_extract(body::JSON, '$.BEAAPI.Results') END AS res
    FROM index_responses
),
records AS (
    SELECT response_id, fetched_at,
           CASE table_id WHEN 8 THEN 'quantity_index' WHEN 11 THEN 'price_index' END AS metric,
           unnest(from_json(json_extract(res, '$.Data'),
                  '[{"Year": "VARCHAR", "Quarter": "VARCHAR", "IndustrYDescription": "VARCHAR", "DataValue": "VARCHAR"}]')) AS r
    FROM parsed
    WHERE table_id IN (8, 11)
      AND (json_extract(res, '$.Error') IS NULL OR json_type(json_extract(res, '$.Error')) = 'NULL')
),
typed AS (
    SELECT response_id, fetched_at, metric,
           trim(regexp_replace(r.IndustrYDescription, '[\s\x{00a0}\x{2007}\x{202f}]+', ' ', 'g')) AS industry_name,
           CASE upper(trim(r.Quarter))
                WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN 'IV' THEN 4
                WHEN 'Q1' THEN 1 WHEN 'Q2' THEN 2 WHEN 'Q3' THEN 3 WHEN 'Q4' THEN 4
                WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4' THEN 4 END AS q,
           trim(r.Year) AS y,
           replace(trim(r.DataValue), ',', '') AS v
    FROM records
)
SELECT l.line_id,
       t.y || '-Q' || CAST(t.q AS VARCHAR) AS period,
       t.metric,
       CAST(t.v AS DOUBLE) AS value,
       t.response_id,
       t.fetched_at
FROM typed t
JOIN industry_lines l ON l.industry_name = t.industry_name
WHERE regexp_full_match(t.v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND t.q IS NOT NULL AND regexp_full_match(t.y, '[0-9]{4}')
