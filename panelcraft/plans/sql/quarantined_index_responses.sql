-- Landed index responses that are error envelopes, with their error code and description,
-- and bodies without results, as unreadable.
WITH parsed AS (
    SELECT response_id, table_id, fetched_at,
           CASE WHEN json_type(j, '$.BEAAPI.Results') = 'ARRAY'
                THEN json_extract(j, '$.BEAAPI.Results[0]')
                ELSE json_extract(j, '$.BEAAPI.Results') END AS res
    FROM (SELECT *, TRY_CAST(body AS JSON) AS j FROM index_responses)
), judged AS (
    SELECT *, coalesce(json_type(json_extract(res, '$.Error')) = 'OBJECT', false) AS failed FROM parsed
)
SELECT response_id, table_id, fetched_at,
       CASE WHEN failed THEN json_extract_string(res, '$.Error.APIErrorCode') ELSE 'unreadable' END AS error_code,
       CASE WHEN failed THEN json_extract_string(res, '$.Error.APIErrorDescription')
            ELSE 'no results in the body' END AS error_description
FROM judged
WHERE failed OR coalesce(json_type(json_extract(res, '$.Data')), 'NULL') <> 'ARRAY'
