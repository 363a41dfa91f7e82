-- uses: incident_verdicts
SELECT report, cause, incident_id, occurred_on, created_on, raw_boro AS boro, how_long_delayed, raw_reason AS reason
FROM (SELECT *, unnest(['delay', 'reason']) AS report, unnest([for_delay, for_reason]) AS cause FROM incident_verdicts)
WHERE cause NOT IN ('accepted', 'skipped')
