select
    weather_date, location_id,
    row_number() over (day order by ingested_at desc nulls last, batch_id desc nulls last) as version_rank,
    count(*) over day as version_count, ingested_at, batch_id, {{measures}}
from weather_readings
where weather_date is not null and location_id is not null
window day as (partition by weather_date, location_id)
