select
    weather_date, location_id,
    avg(temperature_2m_mean) over week as avg_temperature_7d, max(wind_speed_10m_max) over week as max_wind_7d,
    sum(precipitation_sum) over month as precipitation_30d,
    count(precipitation_sum) over month as precipitation_days_30d,
    sum(precipitation_sum) over (partition by location_id, year(weather_date) order by weather_date)
        as precipitation_ytd
from ({{finite_silver}})
window
    week as (partition by location_id order by weather_date range interval 6 day preceding),
    month as (partition by location_id order by weather_date range interval 29 day preceding)
