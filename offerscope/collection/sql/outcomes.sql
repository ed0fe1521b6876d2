WITH parsed AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM result_pages)
SELECT *,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
        WHEN regexp_full_match(coalesce(body, ''), '[\s\v\x85\pZ]*') THEN 'empty'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(document, '$.resultats') NOT IN ('NULL', 'ARRAY') THEN 'malformed'
        WHEN json_array_length(document, '$.resultats') > 0 THEN 'ok'
        ELSE 'empty'
    END AS outcome,
    if(outcome = 'ok', json_extract(document, '$.resultats[*]'), []) AS elements,
    len([e FOR e IN elements IF json_type(e) = 'OBJECT']) AS records
FROM parsed
