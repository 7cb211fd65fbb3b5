-- Landed series responses whose status is not REQUEST_SUCCEEDED, with their messages.
SELECT response_id, fetched_at,
       json_extract_string(body::JSON, '$.status') AS status,
       from_json(json_extract(body::JSON, '$.message'), '["VARCHAR"]') AS messages
FROM series_responses
WHERE coalesce(json_extract_string(body::JSON, '$.status') <> 'REQUEST_SUCCEEDED', true)
