-- uses: log_readings
SELECT * EXCLUDE (value_field) FROM log_readings WHERE value_field = 'value'
