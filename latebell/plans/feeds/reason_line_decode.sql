WITH split AS (
    SELECT line_id, string_split_regex(line_text, '[ \t\n\v\f\r]') AS fields,
           coalesce(regexp_full_match(fields[1], '\d{1,13}') AND fields[2] != '', false) AS valid
    FROM reason_lines
)
SELECT line_id, valid, CASE WHEN valid THEN epoch_ms(fields[1]::BIGINT) END AS event_time,
       event_time::DATE::TIMESTAMP AS event_day, CASE WHEN valid THEN fields[2] END AS reason,
       CASE WHEN event_time::TIME BETWEEN '05:00' AND '11:59' THEN 'AM'
            WHEN event_time::TIME BETWEEN '12:00' AND '19:00' THEN 'PM' END AS band
FROM split
