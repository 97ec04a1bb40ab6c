with
windows as (
    select
        run_id, started_at::date - 2 as end_date, end_date - coalesce(days_back, 30) as start_date,
        greatest(end_date - start_date + 1, 0) as window_days
    from ingest_runs
),
responses as (
    select
        run_id, window_days, coalesce(longest, 0) as positions,
        (
            select count(distinct day)
            from unnest(daily ->> '$.time[*]') as days(day)
            where regexp_full_match(day, '\d{4}-\d\d-\d\d') and try_cast(day as date) between start_date and end_date
        ) as answered
    from ({{judged}}) join windows using (run_id)
    where status in ('ok', 'empty')
)
select
    run_id, count(*) as responses, count(*) filter (answered < window_days) as short_responses,
    sum(window_days)::bigint as requested_days, sum(window_days - answered)::bigint as missing_days,
    sum(positions - answered)::bigint as stray_days
from responses
group by run_id
