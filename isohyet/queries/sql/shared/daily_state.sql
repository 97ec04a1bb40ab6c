-- The daily state summary of a relation named silver.
with
grained as (select {weather_date: weather_date, state: state, country: country} as grain, * from silver),
measured as (select grain, temperature_2m_mean, precipitation_sum from grained),
metrics as ({{exact_metrics}})
select
    weather_date, state, country, count(distinct location_id) as monitored_locations,
    any_value(warmth.mean) as avg_temperature_celsius,
    any_value(wetness.total) as total_precipitation_mm,
    round(max(wind_speed_10m_max), 2) as max_wind_speed_kmh,
    count(*) filter (precipitation_sum = 0) as dry_locations,
    count(*) filter (precipitation_sum >= 5 or precipitation_sum is null) as rainy_locations
from grained
left join metrics warmth on warmth.grain = grained.grain and warmth.measure = 'temperature_2m_mean'
left join metrics wetness on wetness.grain = grained.grain and wetness.measure = 'precipitation_sum'
group by all
