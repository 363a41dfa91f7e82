WITH filled AS (
    SELECT incident_id, delivery_no, coalesce(created_on, '') AS created_on, coalesce(occurred_on, '') AS occurred_on,
           coalesce(boro, '') AS boro, coalesce(reason, '') AS reason,
           coalesce(how_long_delayed, '') AS how_long_delayed
    FROM incidents
)
SELECT *, min(delivery_no) OVER incident AS first_delivery, count(*) OVER incident AS versions
FROM filled
WINDOW incident AS (PARTITION BY incident_id)
QUALIFY row_number() OVER (
    PARTITION BY incident_id ORDER BY (delivery_no, created_on, occurred_on, boro, reason, how_long_delayed) DESC) = 1
