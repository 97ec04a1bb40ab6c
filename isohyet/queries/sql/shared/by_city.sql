-- The by-city summary of a relation named silver.
with
grained as (select {location_id: location_id, city: city, state: state, country: country} as grain, * from silver),
measured as (select grain, temperature_2m_mean, precipitation_sum, wind_speed_10m_max from grained),
metrics as ({{exact_metrics}})
select
    location_id, city, state, country,
    min(weather_date) as first_weather_date, max(weather_date) as last_weather_date, count(*) as total_days,
    any_value(warmth.mean) as avg_temperature_celsius,
    round(max(temperature_2m_max), 2) as max_temperature_celsius,
    round(min(temperature_2m_min), 2) as min_temperature_celsius,
    any_value(wetness.total) as total_precipitation_mm,
    any_value(wind.mean) as avg_max_wind_speed_kmh,
    count(*) filter (precipitation_sum = 0) as dry_days,
    count(*) filter (precipitation_sum >= 20 or precipitation_sum is null) as heavy_rain_days
from grained
left join metrics warmth on warmth.grain = grained.grain and warmth.measure = 'temperature_2m_mean'
left join metrics wetness on wetness.grain = grained.grain and wetness.measure = 'precipitation_sum'
left join metrics wind on wind.grain = grained.grain and wind.measure = 'wind_speed_10m_max'
group by all
