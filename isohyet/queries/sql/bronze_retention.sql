with judged as (
    select
        weather_date, copies,
        weather_date is null or location_id is null
        or coalesce(ingested_at >= max(ingested_at) over () - interval 32 day, false)
        or row_number() over (
            partition by weather_date, location_id order by ingested_at desc nulls last, batch_id desc nulls last
        ) = 1 as kept
    from (select *, count(*) as copies from weather_readings group by all)
)
select
    date_trunc('month', weather_date)::date as weather_month, sum(copies)::bigint as rows_before,
    sum(copies - 1)::bigint as copies_dropped, count(*) filter (not kept) as versions_expired,
    count(*) filter (kept) as rows_kept
from judged
group by all
