with alerts as (
    select weather_date, location_id, min(ingested_at) as first_reported_at, max(precipitation_sum) as peak_mm
    from weather_readings
    where isfinite(precipitation_sum) and precipitation_sum >= 20
    group by all
)
select
    weather_date, location_id, if(precipitation_sum >= 20, 'standing', 'withdrawn') as alert_status,
    first_reported_at, peak_mm, precipitation_sum as current_mm
from alerts join ({{finite_silver}}) using (weather_date, location_id)
