with days as (from ({{silver}}) where isfinite(temperature_2m_mean) and isfinite(precipitation_sum))
select
    later.state, later.country, date_trunc('month', later.weather_date)::date as weather_month,
    count(*) as paired_days, count(distinct later.location_id) as locations,
    avg(later.temperature_2m_mean) as avg_temperature_celsius,
    avg(earlier.temperature_2m_mean) as prior_temperature_celsius,
    avg(later.temperature_2m_mean - earlier.temperature_2m_mean) as temperature_change,
    avg(later.precipitation_sum) as avg_precipitation_mm, avg(earlier.precipitation_sum) as prior_precipitation_mm
from days later join days earlier
    on earlier.location_id = later.location_id and year(earlier.weather_date) = year(later.weather_date) - 1
    and strftime(earlier.weather_date, '%m-%d') = strftime(later.weather_date, '%m-%d')
group by all
