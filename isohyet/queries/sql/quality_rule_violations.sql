with silver as ({{silver}})
select *
from (
    select 'weather_readings', name, 'not_null', null, nulls
    from (
        unpivot (select count(*) - count(columns(['weather_date', 'location_id', 'batch_id', 'state']))
            from weather_readings)
        on columns(*) into name name value nulls
    )
    where nulls > 0
    union all
    select 'weather_locations', 'city', 'unique', city, count(*)
    from weather_locations group by city having count(city) > 1
    union all
    select 'gold_weather_by_city', 'location_id', 'unique', location_id, count(*)
    from ({{by_city}}) group by location_id having count(*) > 1
    union all
    select 'api_responses', 'http_status', 'accepted_values', http_status::varchar, count(*)
    from api_responses where http_status <> 200 group by http_status
    union all
    select 'weather_readings', 'location_id', 'accepted_values', location_id, count(*)
    from weather_readings anti join weather_locations using (location_id)
    where location_id is not null
    group by location_id
) violations (table_name, column_name, check_name, offending_value, row_count)
