with bronze as materialized ({{refreshed_bronze}}), silver as ({{silver_of_bronze}}),
cities as ({{by_city}}), state_days as ({{daily_state}}),
runs as (
    select
        run_id, count(*) filter (bad) as bad_responses, sum(coalesce(longest, 0))::bigint as days,
        min({fetched_at: fetched_at, id: response_id, location_id: location_id, status: status}) filter (bad) as stop
    from (select *, status not in ('ok', 'empty') as bad from ({{judged}}))
        join ingest_runs using (run_id) join weather_locations using (location_id)
    group by run_id
),
checked as (select bool_and(passed) as all_passed from ({{checks}}))
select
    run_id, bad_responses, stop.id as stop_response_id, stop.location_id as stop_location_id,
    stop.status as stop_reason, if(bad_responses = 0, days, 0) as record_count,
    case
        when sum(bad_responses) over () > 0 then 'fetch_failed'
        when not all_passed then 'checks_failed'
        else 'succeeded'
    end as verdict,
    case verdict when 'fetch_failed' then 3 when 'checks_failed' then 1 else 0 end as exit_status
from runs, checked
