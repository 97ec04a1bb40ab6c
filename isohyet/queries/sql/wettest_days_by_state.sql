select
    state, country, year(weather_date) as weather_year,
    row_number() over (
        partition by state, country, weather_year order by precipitation_sum desc, weather_date, location_id
    ) as wet_rank,
    weather_date, location_id, city, precipitation_sum
from ({{finite_silver}})
where precipitation_sum > 0
qualify wet_rank <= 10
