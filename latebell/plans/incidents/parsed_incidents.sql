-- Every row of the incident table (source 'table') and every readable export record (source 'export'), parsed.
-- uses: incident_csv_scan
WITH raw AS (
    SELECT 'table' AS source, NULL::BIGINT AS line_id, incident_id, delivery_no, company, route_no, bus_no,
           occurred_on, created_on, boro, reason, how_long_delayed
    FROM incidents
    UNION ALL
    SELECT 'export', line_id, NULL, NULL, NULL, NULL, NULL, occurred_on, created_on, boro, reason, how_long_delayed
    FROM incident_csv_scan
    WHERE status = 'ok'
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(occurred_on, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
                     AND occurred_on NOT LIKE '0000%'
                THEN TRY_CAST(occurred_on[:23] AS TIMESTAMP) END AS event_time,
           lower(coalesce(how_long_delayed, '')) AS lowered,
           lowered IN ('', '0') AS is_blank,
           contains(lowered, ':') AND contains(lowered, 'est') AS is_arrival
    FROM raw
), pieces AS (
    SELECT *,
           regexp_extract(lowered[:strpos(lowered, 'm')], '(?s)\d.*') AS clock_text,
           regexp_extract_all(lowered, '(\d+(?:[./]\d+)*)(\D*)', 1) AS numbers,
           regexp_extract_all(lowered, '(\d+(?:[./]\d+)*)(\D*)', 2) AS gaps
    FROM timed
), amounts AS (
    SELECT *,
           CASE WHEN regexp_full_match(clock_text, '(0?[1-9]|1[0-2]):[0-5]?\d[ap]m')
                THEN try_strptime(upper(clock_text), '%I:%M%p')::TIME END AS arrival,
           list_transform(numbers, lambda number, i: IF(contains(gaps[i], 'h'), 60, 1) * CASE
               WHEN regexp_full_match(number, '\d+(\.\d+)?') THEN TRY_CAST(number AS DOUBLE)
               WHEN regexp_full_match(number, '\d+/\d+')
               THEN TRY_CAST(split_part(number, '/', 1) AS DOUBLE)
                    / nullif(TRY_CAST(split_part(number, '/', 2) AS DOUBLE), 0) END) AS terms
    FROM pieces
), stated AS (
    SELECT *,
           CASE WHEN is_arrival
                THEN (date_diff('millisecond', event_time::TIME, arrival) + 86400000) % 86400000 // 1000 / 60
                WHEN len(terms) = 0 THEN 0
                WHEN list_count(terms) = len(terms)
                THEN list_sum(terms) / IF(regexp_matches(lowered, '[-/]'), len(terms), 1) END AS total
    FROM amounts
)
SELECT source, line_id, incident_id, delivery_no, company, occurred_on, created_on, how_long_delayed,
       boro AS raw_boro, reason AS raw_reason,
       replace(nullif(boro, ''), ' ', '_') AS boro, replace(nullif(reason, ''), ' ', '_') AS reason,
       nullif(route_no, '') AS route_no, nullif(bus_no, '') AS bus_no,
       event_time, is_blank, is_arrival, arrival, CASE WHEN isfinite(total) THEN total END AS stated_minutes,
       CASE WHEN event_time::TIME BETWEEN '05:00' AND '11:59' THEN 'AM'
            WHEN event_time::TIME BETWEEN '12:00' AND '19:00' THEN 'PM' END AS band
FROM stated
