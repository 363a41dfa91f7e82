SELECT incident_id, coalesce(occurred_on, '') AS occurred_on, coalesce(created_on, '') AS created_on,
       coalesce(boro, '') AS boro, coalesce(reason, '') AS reason, coalesce(how_long_delayed, '') AS how_long_delayed,
       min(delivery_no) AS first_delivery
FROM incidents
GROUP BY 1, 2, 3, 4, 5, 6
