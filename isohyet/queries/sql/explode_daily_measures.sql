select
    response_id, day_index, variable, location_id,
    try_cast(nullif(regexp_extract(daily -> 'time' ->> day_index, '^\d{4}-\d\d-\d\d$'), '') as date) as weather_date,
    (daily -> variable ->> day_index)::double as measure_value
from (select *, unnest(json_keys(daily)) as variable from ({{judged}}) where status = 'ok'),
    unnest(range(longest)) positions (day_index)
where variable <> 'time'
