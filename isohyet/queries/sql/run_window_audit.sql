with runs as (
    select
        run_id, strftime(started_at, '%Y%m%d%H%M%S') as batch_id, started_at::date - 2 as end_date,
        end_date - coalesce(days_back, 30) as start_date, greatest(end_date - start_date + 1, 0) as window_days
    from ingest_runs
)
select
    run_id, batch_id, 'daily_weather_' || batch_id || '.jsonl' as file_name, start_date, end_date, window_days,
    count(loaded) as loaded_rows, count(distinct location_id) as locations,
    locations * window_days - count(distinct (location_id, weather_date))
        filter (location_id is not null and weather_date between start_date and end_date) as missing_days
from runs left join (select *, true as loaded from weather_readings) using (batch_id)
group by run_id, batch_id, start_date, end_date, window_days
