-- uses: common_group_pairs
WITH compared AS (
    SELECT *, list_transform([expected_value, actual_value], lambda text: CASE
        WHEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN text::DOUBLE END) AS numbers
    FROM common_group_pairs
    WHERE expected_value != actual_value
)
SELECT * EXCLUDE (numbers), numbers[2] - numbers[1] AS difference
FROM compared
WHERE difference IS NULL OR abs(difference) > 0.001
