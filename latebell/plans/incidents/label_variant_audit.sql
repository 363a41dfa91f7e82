-- uses: timed_incidents
WITH labels AS (
    SELECT unnest(['boro', 'reason']) AS field, unnest([boro, reason]) AS label FROM timed_incidents
), counts AS (
    SELECT field, label, count(*) AS events,
           trim(regexp_replace(translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               '[_\x{A0}]+', '_', 'g'), '_') AS folded
    FROM labels
    WHERE label IS NOT NULL
    GROUP BY field, label
)
SELECT field, label, folded, events,
       first(label) OVER (PARTITION BY field, folded ORDER BY events DESC, label) AS usual_label
FROM counts
QUALIFY count(*) OVER (PARTITION BY field, folded) > 1
