with
old as (with silver as ({{silver}}) from ({{daily_state}})),
new as (with silver as ({{merged_silver}}) from ({{daily_state}}))
select
    coalesce(old.weather_date, new.weather_date) as weather_date,
    coalesce(old.state, new.state) as state, coalesce(old.country, new.country) as country,
    case when old.weather_date is null then 'added' when new.weather_date is null then 'removed' else 'changed' end
        as change_kind,
    old.monitored_locations as old_locations, new.monitored_locations as new_locations,
    old.avg_temperature_celsius as old_temperature_celsius, new.avg_temperature_celsius as new_temperature_celsius,
    old.total_precipitation_mm as old_precipitation_mm, new.total_precipitation_mm as new_precipitation_mm
from old full join new
    on old.weather_date = new.weather_date
    and old.state is not distinct from new.state and old.country is not distinct from new.country
where old is distinct from new
