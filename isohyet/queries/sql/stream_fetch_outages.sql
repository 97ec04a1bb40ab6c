with
failures as (
    select
        country, location_id, fetched_at,
        fetched_at > lag(fetched_at) over (partition by country order by fetched_at) + interval 10 minute as begins
    from api_responses left join weather_locations using (location_id)
    where http_status is null or http_status >= 400
),
numbered as (select *, count(*) filter (begins) over (partition by country order by fetched_at) as outage from failures)
select
    country, min(fetched_at) as first_failure_at, max(fetched_at) as last_failure_at,
    count(*) as failures, count(distinct location_id) as locations
from numbered
group by country, outage
