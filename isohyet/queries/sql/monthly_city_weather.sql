select
    location_id, date_trunc('month', weather_date)::date as weather_month, last(city order by weather_date) as city,
    count(*) as total_days, total_days = day(last_day(weather_month)) as complete,
    avg(temperature_2m_mean) as avg_temperature_celsius, max(temperature_2m_max) as max_temperature_celsius,
    min(temperature_2m_min) as min_temperature_celsius, sum(precipitation_sum) as total_precipitation_mm,
    count(*) filter (precipitation_sum = 0) as dry_days, count(*) filter (precipitation_sum >= 20) as heavy_rain_days
from ({{finite_silver}})
group by location_id, weather_month
