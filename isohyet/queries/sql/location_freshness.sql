with series as (
    select
        location_id, count(distinct weather_date) as days, max(weather_date) as last_weather_date,
        max(max(weather_date)) over () - max(weather_date) as lag_days,
        days / (max(weather_date) - min(weather_date) + 1) as completeness
    from weather_readings
    where weather_date is not null and location_id is not null
    group by location_id
)
select
    location_id,
    case
        when weather_locations.location_id is null then 'unlisted'
        when days is null then 'never_seen'
        when lag_days > 31 then 'stale'
        else 'fresh'
    end as freshness,
    coalesce(days, 0) as days_present, last_weather_date, lag_days, completeness
from series full join weather_locations using (location_id)
