-- uses: reason_feed_events, usable_profiles
WITH bands AS (
    SELECT profile_name, window_hours, label_length, csv_sep, TRY_CAST(top_n AS INT) AS places,
           unnest(['AM', 'PM']) AS name, TRY_CAST(unnest([am_start, pm_start]) AS TIME) AS opens,
           TRY_CAST(unnest([am_end, pm_end]) AS TIME) AS closes
    FROM usable_profiles
    WHERE regexp_full_match(top_n, '\d{1,4}') AND places > 0
      AND regexp_full_match(am_start || ' ' || am_end || ' ' || pm_start || ' ' || pm_end || ' ',
                            '(([01]\d|2[0-3]):[0-5]\d ){4}')
), ranked AS (
    SELECT profile_name, label_length, csv_sep, places, name,
           time_bucket(to_hours(window_hours), event_time, TIMESTAMP '1970-01-01') AS window_start,
           reason || csv_sep || count(*) AS entry,
           row_number() OVER (PARTITION BY profile_name, window_start, name ORDER BY count(*) DESC, reason) AS rank_no
    FROM reason_feed_events JOIN bands ON event_time::TIME BETWEEN opens AND closes
    GROUP BY profile_name, label_length, csv_sep, places, name, window_start, reason
)
SELECT profile_name, window_start,
       concat(left(strftime(window_start, '%d-%m-%Y %H:%M:%S'), label_length),
              csv_sep, 'AM', string_agg(csv_sep || entry, '' ORDER BY rank_no) FILTER (name = 'AM'),
              csv_sep, 'PM', coalesce(string_agg(csv_sep || entry, '' ORDER BY rank_no) FILTER (name = 'PM'), csv_sep)
       ) AS report_line
FROM ranked
WHERE rank_no <= places
GROUP BY profile_name, window_start, label_length, csv_sep
