with
versions as (select distinct *, [{{measures}}] as measures, {{precipitation_class}} as class from weather_readings),
final as (select *, [{{measures}}] as measures from ({{silver}}))
select
    v.ingested_at::date - weather_date as age_days, count(*) as versions,
    count(*) filter (v.measures is distinct from f.measures) as changed_versions,
    count(*) filter (v.class <> f.precipitation_class) as class_changes,
    avg(abs(v.temperature_2m_mean - f.temperature_2m_mean))
        filter (isfinite(v.temperature_2m_mean) and isfinite(f.temperature_2m_mean)) as mean_temperature_error,
    avg(abs(v.precipitation_sum - f.precipitation_sum))
        filter (isfinite(v.precipitation_sum) and isfinite(f.precipitation_sum)) as mean_precipitation_error
from versions v join final f using (weather_date, location_id)
where v.ingested_at is not null and (v.ingested_at <> f.ingested_at or v.batch_id is distinct from f.batch_id)
group by age_days
