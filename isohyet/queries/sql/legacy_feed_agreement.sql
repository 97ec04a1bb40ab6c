with
newest as (
    select distinct on (weather_date, location_id) weather_date, location_id, {{measures}}
    from (from legacy_readings union all by name (from weather_readings limit 0))
    where weather_date is not null and location_id is not null
    order by
        weather_date, location_id, ingested_at desc, batch_id desc, temperature_2m_max desc, temperature_2m_min desc,
        temperature_2m_mean desc, precipitation_sum desc, rain_sum desc, wind_speed_10m_max desc
),
theirs as (
    select weather_date, location_id, measure, case when isfinite(value) then value end as offered
    from newest unpivot include nulls (value for measure in ({{measures}}))
    where measure in (select column_name from (describe legacy_readings))
),
ours as (from ({{finite_silver}}) unpivot (held for measure in ({{measures}})))
select
    date_trunc('month', weather_date)::date as weather_month, measure,
    count(offered - held) as shared_days, count(*) filter (offered = held) as equal_days,
    avg(offered - held) as mean_difference, avg(abs(offered - held)) as mean_absolute_difference,
    count(offered) filter (held is null) as fillable_days
from theirs left join ours using (weather_date, location_id, measure)
group by all
