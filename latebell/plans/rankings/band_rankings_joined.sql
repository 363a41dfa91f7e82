-- uses: daily_reason_ranks
WITH lists AS (
    SELECT window_start, band, list({'reason': reason, 'events': events} ORDER BY rank_no) AS ranking,
           list(reason) AS reasons
    FROM daily_reason_ranks
    WHERE rank_no <= 3
    GROUP BY 1, 2
)
SELECT window_start, morning.ranking AS am, afternoon.ranking AS pm,
       list_sort(list_intersect(coalesce(morning.reasons, []), coalesce(afternoon.reasons, []))) AS in_both
FROM (FROM lists WHERE band = 'AM') AS morning
FULL JOIN (FROM lists WHERE band = 'PM') AS afternoon USING (window_start)
