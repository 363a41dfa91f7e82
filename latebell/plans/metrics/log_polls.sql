-- Every stamped poll with its objects, which are null if it is corrupt.
-- uses: log_headers
WITH pieces AS (
    SELECT log_id, vertex_name, string_split_regex(body, '\[" *\d{1,10}([.,]\d{1,6})? *"\]') AS texts,
           regexp_extract_all(body, '\[" *(\d{1,10}([.,]\d{1,6})?) *"\]', 1) AS stamps
    FROM log_headers
), polls AS (
    SELECT log_id, vertex_name, generate_subscripts(texts, 1)::INT AS poll_no, unnest(texts) AS text,
           unnest(stamps) AS stamp
    FROM pieces
), parsed AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, which are not JSON.
    SELECT *, CASE WHEN NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                   THEN TRY_CAST(text AS JSON) END AS poll
    FROM polls
    WHERE stamp IS NOT NULL
)
SELECT log_id, vertex_name, poll_no,
       make_timestamp((replace(stamp, ',', '.')::DECIMAL(24, 6) * 1000000)::BIGINT) AS polled_at,
       CASE WHEN json_type(poll) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(poll, '$[*]'))
            THEN poll -> '$[*]' END AS items
FROM parsed
