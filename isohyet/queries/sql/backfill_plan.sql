with
days as (select distinct location_id, weather_date from weather_readings where location_id is not null),
horizon as (select max(weather_date) as horizon from days),
expected as (
    select
        location_id,
        unnest(generate_series(coalesce(min(weather_date), horizon - 30), horizon, interval 1 day))::date
            as weather_date
    from weather_locations left join days using (location_id), horizon
    group by location_id, horizon
),
missing as (
    select *, weather_date - (row_number() over (partition by location_id order by weather_date))::int as gap
    from expected anti join days using (location_id, weather_date)
),
cut as (
    select *, (row_number() over (partition by location_id, gap order by weather_date) - 1) // 31 as part from missing
)
select location_id, min(weather_date) as start_date, max(weather_date) as end_date, count(*) as missing_days
from cut
group by location_id, gap, part
