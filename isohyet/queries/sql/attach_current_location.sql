with
own as (
    select *, struct_pack(city, state, country, latitude, longitude) as place from ({{silver}})
),
listed as (select location_id, struct_pack(city, state, country, latitude, longitude) as place from weather_locations)
select
    weather_date, location_id, unnest(coalesce(listed.place, own.place)), {{measures}},
    case
        when listed.location_id is null then 'unlisted'
        when listed.place is distinct from own.place then 'restated'
        else 'same'
    end as location_status
from own left join listed using (location_id)
