with
versions as (select distinct * from weather_readings where weather_date is not null and location_id is not null),
compared as (
    select *, row_number() over oldest_first as age,
        [{{measures}}] is distinct from lag([{{measures}}]) over oldest_first as changed
    from versions
    window oldest_first as (
        partition by weather_date, location_id order by ingested_at nulls first, batch_id nulls first
    )
),
numbered as (
    select *, count(*) filter (changed) over (partition by weather_date, location_id order by age) as revision
    from compared
),
revisions as (
    select weather_date, location_id, revision, {{measures}}, count(*) as fetch_count,
        first(ingested_at order by age) as valid_from
    from numbered
    group by all
)
select *, lead(valid_from) over day as valid_to, lead(revision) over day is null as is_current
from revisions
window day as (partition by weather_date, location_id order by revision)
