with
records as (
    select 'daily_weather_' || batch_id as batch_name, location_id, origin.response_id, origin.day_index,
        count(*) over (partition by batch_id, location_id) as record_count
    from ({{response_days}})
    where origin.run_landed
),
arrays as (
    select response_id, key as variable, value
    from ({{judged}}), json_each(daily)
    where status = 'ok' and key not in (
        'time', 'location_id', 'city', 'state', 'country', 'latitude', 'longitude',
        'source', 'source_url', '_ingested_at', '_batch_id')
),
elements as (select *, try_cast(value ->> day_index as double) as number from records join arrays using (response_id))
select
    batch_name, location_id, variable, record_count,
    count(*) as value_count, min(number) as min_value, max(number) as max_value, sum(number) as total_value
from elements
where number is not null
group by all
