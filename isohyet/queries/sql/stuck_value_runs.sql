with days as (
    select *,
        weather_date - (row_number() over (partition by location_id, measure, value order by weather_date))::int as run
    from (
        unpivot ({{finite_silver}})
        on temperature_2m_max, temperature_2m_min, temperature_2m_mean, wind_speed_10m_max into name measure value value
    )
)
select
    location_id, measure, min(weather_date) as start_date, max(weather_date) as end_date,
    count(*) as run_days, value as stuck_value
from days
group by location_id, measure, value, run
having run_days >= 5
