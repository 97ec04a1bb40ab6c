with sites as materialized (from weather_locations where abs(latitude) <= 90 and abs(longitude) <= 180)
select a.location_id, b.location_id as neighbor_id, {{distance_km}} as distance_km
from sites a join sites b on a.location_id <> b.location_id
