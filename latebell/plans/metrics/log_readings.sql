-- Every finite number in a value field of an object with a string id.
-- uses: log_polls
WITH objects AS (
    SELECT log_id, vertex_name, poll_no, polled_at, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
    FROM log_polls
)
SELECT log_id, vertex_name, poll_no, item_no, item ->> '$.id' AS metric_id, polled_at, value_field,
       TRY_CAST(item ->> value_field AS DOUBLE) AS metric_value
FROM (SELECT *, unnest(['value', 'min', 'max', 'avg', 'sum']) AS value_field FROM objects)
WHERE json_type(item, '$.id') = 'VARCHAR' AND isfinite(metric_value)
  AND regexp_full_match(item ->> value_field, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
