with
readings as materialized (
    from ({{finite_silver}}) where precipitation_sum >= 0 and abs(latitude) <= 90 and abs(longitude) <= 180
),
nodes as (
    select north / 2 as latitude, east / 2 as longitude from range(-179, 180) n (north), range(-360, 360) e (east)
),
reach as (
    select a.*, b.latitude as grid_latitude, b.longitude as grid_longitude, {{distance_km}} as km
    from (select distinct latitude, longitude from readings) a
    join nodes b on b.latitude between a.latitude - 1 and a.latitude + 1
    where km <= 50
)
select
    weather_date, grid_latitude, grid_longitude, count(*) as reading_count,
    sum(precipitation_sum / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) as precipitation_mm
from readings join reach using (latitude, longitude)
group by all
