-- Every log as its header's fields and the text after the header.
WITH parts AS (
    SELECT log_id, coalesce(log_text, '') AS text,
           CASE WHEN text NOT LIKE '{%' THEN '' WHEN contains(text, '}[') THEN text[:strpos(text, '}[')]
                ELSE text END AS header_text,
           TRY_CAST(header_text AS JSON) AS header
    FROM metric_logs
)
SELECT log_id, IF(json_type(header, '$.name') = 'VARCHAR', header ->> '$.name', NULL) AS given_name,
       coalesce(given_name, 'missing') AS vertex_name,
       CASE WHEN json_type(header, '$.parallelism') = 'UBIGINT'
            THEN TRY_CAST(header ->> '$.parallelism' AS INT) END AS parallelism,
       text[len(header_text) + 1:] AS body
FROM parts
