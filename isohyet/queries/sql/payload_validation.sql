select
    response_id, run_id, location_id, status,
    case status when 'ok' then longest when 'empty' then 0 end as day_count,
    case when status = 'ok' then coalesce(array_to_string([
        name for name in [
            'precipitation_sum', 'rain_sum', 'temperature_2m_max', 'temperature_2m_mean', 'temperature_2m_min',
            'time', 'wind_speed_10m_max'
        ] if not list_contains(json_keys(daily), name)
    ], ','), '') end as missing_fields
from ({{judged}})
