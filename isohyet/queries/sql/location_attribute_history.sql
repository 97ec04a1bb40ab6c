with
days as (
    select
        *,
        row_number() over (partition by location_id order by weather_date)
        - row_number() over (
            partition by location_id, city, state, country, latitude, longitude order by weather_date
        ) as run
    from ({{silver}})
)
select
    location_id, city, state, country, latitude, longitude, row_number() over periods as period_number,
    min(weather_date) as first_weather_date, max(weather_date) as last_weather_date, count(*) as day_count,
    lead(location_id) over periods is null as is_current
from days
group by location_id, city, state, country, latitude, longitude, run
window periods as (partition by location_id order by min(weather_date))
