WITH split AS (
    SELECT line_id, string_split_regex(line_text, '[ \t\n\v\f\r]') AS fields,
           coalesce(regexp_full_match(fields[1], '\d{1,13}') AND fields[2] != ''
                    AND regexp_full_match(fields[3], '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                    AND isfinite(TRY_CAST(fields[3] AS FLOAT)), false) AS valid
    FROM delay_lines
)
SELECT line_id, valid, CASE WHEN valid THEN epoch_ms(fields[1]::BIGINT) END AS event_time,
       CASE WHEN valid THEN fields[2] END AS boro, CASE WHEN valid THEN fields[3]::DOUBLE END AS delay_minutes
FROM split
