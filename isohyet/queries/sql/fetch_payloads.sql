with first_answers as (
    from api_responses qualify row_number() over (partition by run_id, location_id order by fetched_at, response_id) = 1
)
select
    run_id, location_id,
    case when http_status is null then 'no_answer' when http_status >= 400 then 'http_error'
        else 'fetched' end as outcome,
    http_status, response_body
from (from ingest_runs, weather_locations) left join first_answers using (run_id, location_id)
where run_kind = 'scheduled' and run_id in (select run_id from api_responses)
    and abs(latitude) <= 90 and abs(longitude) <= 180
