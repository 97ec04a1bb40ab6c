with
days as ({{finite_silver}}),
verdicts as (
    select
        d.weather_date, d.location_id, d.batch_id,
        d.temperature_2m_min > d.temperature_2m_max as min_above_max,
        d.temperature_2m_min + d.temperature_2m_max is not null
            and (d.temperature_2m_mean < d.temperature_2m_min or d.temperature_2m_mean > d.temperature_2m_max)
            as mean_outside_range,
        d.precipitation_sum < 0 as negative_precipitation,
        d.rain_sum > d.precipitation_sum as rain_above_precipitation,
        d.wind_speed_10m_max < 0 as negative_wind,
        (round(d.temperature_2m_mean - p.temperature_2m_mean, 6) > 8
            and round(d.temperature_2m_mean - n.temperature_2m_mean, 6) > 8)
        or (round(p.temperature_2m_mean - d.temperature_2m_mean, 6) > 8
            and round(n.temperature_2m_mean - d.temperature_2m_mean, 6) > 8)
            as temperature_spike
    from days d
    left join days p on p.location_id = d.location_id and p.weather_date = d.weather_date - 1
    left join days n on n.location_id = d.location_id and n.weather_date = d.weather_date + 1
)
select weather_date, location_id, rule_name, batch_id
from (unpivot verdicts on columns(* exclude (weather_date, location_id, batch_id)) into name rule_name value broken)
where broken
