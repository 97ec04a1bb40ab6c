with recursive
links as materialized (from ({{site_pairs}}) where distance_km <= 5),
reached as (
    select location_id, location_id as member from weather_locations
    union
    select reached.location_id, neighbor_id from reached join links on links.location_id = member
)
select location_id, min(member) as group_id, count(*) as group_size from reached group by all
