select
    date_trunc('month', weather_date)::date as weather_month, region_level,
    if(region_level = 'all', null, days.country) as country, if(region_level = 'state', days.state, null) as state,
    count(distinct location_id) as locations, count(*) as location_days,
    avg(temperature_2m_mean) as avg_temperature_celsius, avg(precipitation_sum) as avg_precipitation_mm,
    max(wind_speed_10m_max) as max_wind_speed_kmh
from ({{finite_silver}}) days, unnest(['state', 'country', 'all']) levels (region_level)
group by all
