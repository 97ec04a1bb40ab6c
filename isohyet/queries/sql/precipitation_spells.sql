with days as (
    select
        *, if(precipitation_sum = 0, 'dry', 'rainy') as spell_kind,
        weather_date - (row_number() over (partition by location_id, spell_kind order by weather_date))::int as run
    from ({{finite_silver}})
    where precipitation_sum = 0 or precipitation_sum >= 5
)
select
    location_id, min(weather_date) as start_date, max(weather_date) as end_date, spell_kind, count(*) as spell_days,
    sum(precipitation_sum) as total_precipitation_mm,
    count(*) = max(count(*)) over (partition by location_id, spell_kind) as is_longest
from days
group by location_id, spell_kind, run
having spell_days >= 3
