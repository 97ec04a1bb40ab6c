select * exclude (feed), feed
from (
    select *, 'weather_readings' as feed from weather_readings
    union all by name
    select *, 'legacy_readings' as feed from legacy_readings
)
