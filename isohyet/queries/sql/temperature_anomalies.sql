with
days as (select *, month(weather_date) as month from ({{finite_silver}}) where temperature_2m_mean is not null),
baselines as (
    select
        location_id, month, count(*) as baseline_days,
        if(count(*) >= 20, avg(temperature_2m_mean), null) as normal_celsius,
        if(count(distinct temperature_2m_mean) > 1, stddev_samp(temperature_2m_mean), null) as spread
    from days
    group by location_id, month
)
select
    weather_date, location_id, temperature_2m_mean, baseline_days, normal_celsius,
    temperature_2m_mean - normal_celsius as anomaly_celsius, anomaly_celsius / spread as z_score
from days join baselines using (location_id, month)
