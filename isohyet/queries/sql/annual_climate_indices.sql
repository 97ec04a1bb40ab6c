with days as (
    select *, temperature_2m_mean - 18 as excess,
        if(count(precipitation_sum) over five = 5, sum(precipitation_sum) over five, null) as five_day_mm
    from ({{finite_silver}})
    window five as (partition by location_id order by weather_date range interval 4 day preceding)
)
select
    location_id, year(weather_date) as weather_year, count(*) as observed_days,
    count(*) filter (temperature_2m_max > 30) as hot_days, count(*) filter (temperature_2m_min < 0) as frost_days,
    sum(abs(excess) + excess) / 2 as cooling_degree_days, sum(abs(excess) - excess) / 2 as heating_degree_days,
    max(precipitation_sum) as max_1day_mm, max(five_day_mm) as max_5day_mm
from days
group by all
