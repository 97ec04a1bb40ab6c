with
observed as (
    select location_id, weather_date, temperature_2m_mean as celsius from ({{silver}}) where isfinite(celsius)
),
calendar as (
    select location_id, unnest(generate_series(min(weather_date), max(weather_date), interval 1 day))::date as day
    from observed
    group by location_id
),
bracketed as (
    select
        day, c.location_id, b.weather_date - a.weather_date as stride,
        a.celsius + (b.celsius - a.celsius) * (day - a.weather_date) / greatest(stride, 1) as on_the_line
    from calendar c
    asof join observed a on a.location_id = c.location_id and day >= a.weather_date
    asof join observed b on b.location_id = c.location_id and day <= b.weather_date
)
select
    day as weather_date, location_id, if(stride <= 4, on_the_line, null) as temperature_celsius,
    case when stride = 0 then 'observed' when stride <= 4 then 'interpolated' else 'missing' end as fill_status
from bracketed
