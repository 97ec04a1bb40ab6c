with
days as (from ({{finite_silver}}) where temperature_2m_max is not null),
thresholds as (
    select location_id, quantile_disc(temperature_2m_max, 0.9) as threshold_celsius
    from days group by all having count(*) >= 100
),
hot as (
    select *, weather_date - (row_number() over (partition by location_id order by weather_date))::int as run
    from days join thresholds using (location_id)
    where temperature_2m_max > threshold_celsius
)
select
    location_id, min(weather_date) as start_date, max(weather_date) as end_date, count(*) as wave_days,
    threshold_celsius, max(temperature_2m_max) as peak_celsius,
    first(weather_date order by temperature_2m_max desc, weather_date) as peak_date
from hot
group by location_id, threshold_celsius, run
having wave_days >= 3
