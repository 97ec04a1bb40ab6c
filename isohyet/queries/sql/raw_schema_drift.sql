select
    key as field_name,
    case when type = 'VARCHAR' then 'string' when type in ('DOUBLE', 'BIGINT', 'UBIGINT') then 'number'
        else lower(type) end
        as json_type,
    key in (
        'time', 'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'precipitation_sum', 'rain_sum',
        'wind_speed_10m_max', 'location_id', 'city', 'state', 'country', 'latitude', 'longitude', 'source',
        'source_url', '_ingested_at', '_batch_id'
    ) as declared,
    count(*) as line_count, count(distinct file_name) as file_count,
    min(landed_at) as first_landed_at, max(landed_at) as last_landed_at
from ({{lines}}), json_each(object)
where finished
group by all
