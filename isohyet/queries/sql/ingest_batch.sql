select
    'daily_weather_' || batch_id as batch_name, origin.day_text as time, {{measures}},
    location_id, city, state, country, latitude, longitude, source, source_url,
    strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') as _ingested_at, batch_id as _batch_id
from ({{response_days}})
where origin.run_landed
