select
    weather_date, location_id, city, state, country, latitude, longitude, batch_id,
    case when isfinite(columns('_(max|min|mean|sum)$')) then columns('_(max|min|mean|sum)$') end
from ({{silver}})
