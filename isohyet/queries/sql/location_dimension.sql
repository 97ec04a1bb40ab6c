select
    *,
    case
        when coalesce(isnan(latitude) or isnan(longitude), true) then 'missing'
        when abs(latitude) > 90 or abs(longitude) > 180 then 'out_of_range'
        else 'ok'
    end as coordinate_status,
    case when coordinate_status = 'ok' then count(*) over (partition by latitude, longitude) end as same_spot_locations
from weather_locations
