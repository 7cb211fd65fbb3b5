-- Raw monthly points of the succeeded series-service responses, M01..M12 only.
WITH ok AS (
    SELECT response_id, fetched_at,
           unnest(from_json(json_extract(body::JSON, '$.Results.series'),
                  '[{"seriesID": "VARCHAR", "data": [{"year": "VARCHAR", "period": "VARCHAR", "value": "VARCHAR"}]}]')) AS s
    FROM series_responses
    WHERE json_extract_string(body::JSON, '$.status') = 'REQUEST_SUCCEEDED'
),
points AS (
    SELECT response_id, fetched_at, s.seriesID AS series_id, unnest(s.data) AS d FROM ok
)
SELECT series_id,
       CAST(trim(d.year) AS INTEGER) AS year,
       d.period AS period,
       trim(d.year) || '-' || substr(d.period, 2, 2) AS period_month,
       CASE WHEN regexp_full_match(trim(d.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trim(d.value) AS DOUBLE) END AS value,
       response_id, fetched_at
FROM points
WHERE regexp_full_match(d.period, 'M(0[1-9]|1[0-2])') AND regexp_full_match(trim(d.year), '[0-9]+')
