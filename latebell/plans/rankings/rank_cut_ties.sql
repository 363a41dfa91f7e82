-- uses: daily_reason_ranks
SELECT *, rank_no <= 3 AS reported
FROM daily_reason_ranks
WINDOW ranking AS (PARTITION BY window_start, band)
QUALIFY events = max(events) FILTER (rank_no = 3) OVER ranking
    AND events = max(events) FILTER (rank_no = 4) OVER ranking
