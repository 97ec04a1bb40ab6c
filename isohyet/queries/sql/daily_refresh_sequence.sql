with
runs as (
    select run_id, bool_and(status in ('ok', 'empty')) as landed,
        row_number() over (order by started_at, run_id) as turn
    from ({{judged}}) join ingest_runs using (run_id) join weather_locations using (location_id)
    group by run_id, started_at
),
records as (
    select origin.run_id, origin.sound, weather_date, location_id from ({{response_days}}) where origin.run_landed
),
days as (
    select turn, turn = min(turn) over (partition by weather_date, location_id) as is_new
    from (
        select 0 as turn, weather_date, location_id from weather_readings
        union
        select turn, weather_date, location_id from records join runs using (run_id) where sound
    )
    where weather_date is not null and location_id is not null
)
select
    run_id, landed,
    (select count(*) from records where records.run_id = runs.run_id) as record_count,
    (select count(*) from days where days.turn = runs.turn and is_new) as new_days,
    (select count(*) from days where days.turn = runs.turn and not is_new) as refetched_days,
    (select count(*) from days where days.turn <= runs.turn and is_new) as silver_rows
from runs
