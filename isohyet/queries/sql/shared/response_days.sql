-- One bronze row for each position of each usable response of a known run and location.
with matched as (
    select *, bool_and(status in ('ok', 'empty')) over (partition by run_id) as run_landed
    from ({{judged}}) join ingest_runs using (run_id) join weather_locations using (location_id)
)
select
    try_cast(nullif(regexp_extract(daily -> 'time' ->> position, '^\d{4}-\d\d-\d\d$'), '') as date) as weather_date,
    location_id, city, state, country, latitude, longitude,
    (daily -> 'temperature_2m_max' ->> position)::double as temperature_2m_max,
    (daily -> 'temperature_2m_min' ->> position)::double as temperature_2m_min,
    (daily -> 'temperature_2m_mean' ->> position)::double as temperature_2m_mean,
    (daily -> 'precipitation_sum' ->> position)::double as precipitation_sum,
    (daily -> 'rain_sum' ->> position)::double as rain_sum,
    (daily -> 'wind_speed_10m_max' ->> position)::double as wind_speed_10m_max,
    'weather-archive' as source, request_url as source_url,
    fetched_at as ingested_at, strftime(started_at, '%Y%m%d%H%M%S') as batch_id,
    {
        run_id: run_id, run_landed: run_landed, response_id: response_id,
        day_index: position, day_text: daily -> 'time' ->> position,
        sound: (weather_date is not null or (daily -> 'time' ->> position) is null)
            and (isinf(latitude) or isinf(longitude)) is not true
    } as origin
from (select *, unnest(range(longest)) as position from matched where status = 'ok')
