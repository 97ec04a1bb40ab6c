-- The readings of the sound lines of finished files. The session's time zone must be UTC.
select
    try_cast(object ->> 'time' as date) as weather_date,
    unnest(json_transform(object, '{
        "location_id": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "country": "VARCHAR",
        "latitude": "DOUBLE", "longitude": "DOUBLE",
        "temperature_2m_max": "DOUBLE", "temperature_2m_min": "DOUBLE", "temperature_2m_mean": "DOUBLE",
        "precipitation_sum": "DOUBLE", "rain_sum": "DOUBLE", "wind_speed_10m_max": "DOUBLE",
        "source": "VARCHAR", "source_url": "VARCHAR"}')),
    try_cast(object ->> '_ingested_at' as timestamptz)::timestamp as ingested_at,
    object ->> '_batch_id' as batch_id,
    file_name
from ({{lines}})
where finished and line_id not in (select line_id from ({{failures}}))
