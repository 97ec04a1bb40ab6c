with
providers as (
    select weather_date, location_id, count(distinct [batch_id]) as batches from weather_readings group by all
),
standing as (select batch_id, batches from ({{silver}}) join providers using (weather_date, location_id))
select
    batch_id,
    (select min(run_id) from ingest_runs where strftime(started_at, '%Y%m%d%H%M%S') = r.batch_id) as run_id,
    count(*) as row_count, count(distinct location_id) as locations,
    min(weather_date) as first_weather_date, max(weather_date) as last_weather_date,
    (select count(*) from standing s where s.batch_id is not distinct from r.batch_id) as silver_rows,
    (select count(*) from standing s where s.batch_id is not distinct from r.batch_id and batches = 1) as sole_rows
from weather_readings r
group by batch_id
