-- uses: incident_verdicts
SELECT delivery_no, coalesce(company, '') AS company, count(*) AS input_rows,
       count(*) FILTER (for_delay = 'accepted') AS delay_accepted,
       count(*) FILTER (for_delay = 'skipped') AS delay_skipped,
       count(*) FILTER (for_delay = 'boro') AS bad_boro,
       count(*) FILTER (for_delay = 'delay') AS bad_delay,
       count(*) FILTER (for_delay = 'timestamp') AS bad_timestamp,
       count(*) FILTER (for_reason = 'accepted') AS reason_accepted,
       count(*) FILTER (for_reason != 'accepted') AS reason_rejected
FROM incident_verdicts
GROUP BY 1, 2
