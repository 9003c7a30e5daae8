-- Each request once, with its body if that is a JSON object.
SELECT request_id, requested_at, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS body
FROM (SELECT DISTINCT request_id, requested_at, try_cast(body_json AS JSON) AS parsed FROM score_requests)
