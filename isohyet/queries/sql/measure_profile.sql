with
silver as ({{silver}}),
names as (select column_name as measure from (describe select {{measures}} from weather_readings)),
measured as (
    select measure, raw, case when isfinite(raw) then raw end as value, location_id
    from silver unpivot include nulls (raw for measure in ({{measures}}))
)
select
    measure, count(location_id) - count(raw) as null_count, count(raw) - count(value) as non_finite_count,
    count(value) as value_count, count(distinct value) as distinct_count,
    min(value) as min_value, max(value) as max_value, avg(value) as mean_value, stddev_samp(value) as stddev_value,
    quantile_disc(value, 0.01) as p01, quantile_disc(value, 0.5) as p50, quantile_disc(value, 0.99) as p99
from names left join measured using (measure)
group by measure
