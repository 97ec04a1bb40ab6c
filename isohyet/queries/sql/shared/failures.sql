-- Every line and field that does not convert.
with
lines as ({{lines}}),
fields as (
    select line_id, file_name, field_name, object ->> field_name as text, json_type(object -> field_name) as kind
    from lines, unnest([
        'time', '_ingested_at', 'latitude', 'longitude', 'temperature_2m_max', 'temperature_2m_min',
        'temperature_2m_mean', 'precipitation_sum', 'rain_sum', 'wind_speed_10m_max'
    ]) names (field_name)
)
select line_id, '*' as field_name, file_name, 'not_json' as reason, null as bad_text from lines where object is null
union all
select
    line_id, field_name, file_name,
    case field_name when 'time' then 'bad_date' when '_ingested_at' then 'bad_timestamp' else 'bad_number' end,
    case when kind = 'VARCHAR' then text end
from fields
where text is not null and not case field_name
    when 'time' then regexp_full_match(text, '\d{4}-\d\d-\d\d') and try_cast(text as date) is not null
    when '_ingested_at' then
        regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
        and try_cast(text as timestamptz) is not null
    else regexp_full_match(text, 'NaN|-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
end
