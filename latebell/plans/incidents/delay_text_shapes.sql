-- uses: delay_text_minutes
SELECT regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\d+', '9', 'g')
           AS shape,
       count(*) AS input_rows, count(*) - count(delay_minutes) AS unparsable, min(delay_minutes) AS min_minutes,
       avg(delay_minutes) AS avg_minutes, max(delay_minutes) AS max_minutes, min(text) AS example
FROM (SELECT coalesce(how_long_delayed, '') AS text, delay_minutes FROM delay_text_minutes)
GROUP BY 1
