-- After a first run, which takes in all reports before it closes a week.
SELECT * EXCLUDE (n_late) FROM {{stream_weekly_takings}}
WHERE week_start + INTERVAL 35 DAY <= (
    SELECT max(shown_at) FROM {{shared/counted_reports}}
    WHERE shown_at <= least(received_at, make_timestamp(epoch_us(now()))) + INTERVAL 1 DAY)
