with
withdrawn as (select strftime(started_at, '%Y%m%d%H%M%S') as batch_id from ingest_runs where run_kind = 'manual'),
orphaned as (
    select weather_date, location_id, batch_id as withdrawn_batch_id
    from ({{silver}}) semi join withdrawn using (batch_id)
),
corrected as (with bronze as (from weather_readings anti join withdrawn using (batch_id)) {{silver_of_bronze}})
select
    weather_date, location_id, if(precipitation_class is null, 'removed', 'restored') as rollback_action,
    withdrawn_batch_id, ingested_at, batch_id, {{measures}}
from orphaned left join corrected using (weather_date, location_id)
