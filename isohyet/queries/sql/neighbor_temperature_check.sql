with days as (
    select
        weather_date, location_id,
        temperature_2m_mean - avg(temperature_2m_mean) over (partition by location_id, month(weather_date)) as departure
    from ({{silver}})
    where isfinite(temperature_2m_mean)
)
select own.*, median(other.departure) as neighbor_departure, count(*) as neighbor_count
from days own
join ({{neighbors}}) using (location_id)
join days other on other.location_id = neighbor_id and other.weather_date = own.weather_date
group by all
having neighbor_count >= 3 and abs(own.departure - neighbor_departure) > 5
