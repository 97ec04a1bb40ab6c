select
    location_id,
    row_number() over (partition by location_id order by round(distance_km * 1000), neighbor_id) as neighbor_rank,
    neighbor_id, distance_km
from ({{site_pairs}})
where distance_km <= 100
qualify neighbor_rank <= 5
