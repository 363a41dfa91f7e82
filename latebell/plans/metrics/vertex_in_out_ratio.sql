-- uses: usable_samples
WITH rates AS (
    SELECT vertex, log_name, metric_id LIKE '%InPerSecond' AS inbound, avg(metric_value) AS rate
    FROM usable_samples
    WHERE regexp_matches(metric_id, 'numRecords(In|Out)PerSecond$')
    GROUP BY vertex, log_name, metric_id
)
SELECT vertex, count(DISTINCT log_name)::INT AS subtasks, sum(rate) FILTER (inbound) AS in_rate,
       sum(rate) FILTER (NOT inbound) AS out_rate, out_rate / nullif(in_rate, 0) AS out_per_in,
       max(rate) FILTER (inbound) / nullif(avg(rate) FILTER (inbound), 0) AS in_skew
FROM rates
GROUP BY 1
