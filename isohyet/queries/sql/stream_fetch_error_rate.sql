select
    time_bucket(interval 10 minute, fetched_at) - to_minutes(10 * back) as window_start,
    window_start + interval 30 minute as window_end,
    count(*) as requests, count(*) - count(http_status) as timeouts,
    count(*) filter (http_status >= 400) as http_errors,
    (timeouts + http_errors) / requests as failure_rate
from api_responses, range(3) steps (back)
group by window_start
