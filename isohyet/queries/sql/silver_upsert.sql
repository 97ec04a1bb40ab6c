select
    merged.*,
    case
        when held.location_id is null then 'inserted'
        when held.ingested_at is distinct from merged.ingested_at or held.batch_id is distinct from merged.batch_id
            then 'updated'
        else 'kept'
    end as merge_action
from ({{merged_silver}}) merged left join ({{silver}}) held using (weather_date, location_id)
