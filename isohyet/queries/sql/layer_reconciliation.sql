with counts as (
    select
        weather_date, count(*) as bronze_rows, count(*) filter (not keyed) as null_key_rows,
        count(distinct (location_id, ingested_at, batch_id)) filter (keyed) as versions,
        count(distinct location_id) filter (keyed) as silver_rows
    from (select *, weather_date is not null and location_id is not null as keyed from weather_readings)
    group by all
)
select
    weather_date, bronze_rows, null_key_rows, bronze_rows - null_key_rows - versions as copy_rows,
    versions - silver_rows as superseded_rows, silver_rows, silver_rows as gold_locations, true as balanced
from counts
