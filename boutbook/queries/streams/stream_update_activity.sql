SELECT to_timestamp(floor(epoch(entered_at) / 3600) * 3600) AS hour_start, count(*) AS updates,
    count(*) FILTER (deleted) AS deletions, count(DISTINCT match_id) AS matches_touched,
    count(*) FILTER (delay > 3600) AS late_updates, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(entered_at)) / 1e6 AS delay FROM updates)
GROUP BY hour_start
