with days as (
    unpivot ({{finite_silver}})
    on temperature_2m_max as hottest, temperature_2m_min as coldest,
        precipitation_sum as wettest, wind_speed_10m_max as windiest
    into name record_kind value record_value
)
select
    weather_date, location_id, record_kind, record_value,
    if(record_kind = 'coldest', min(record_value) over earlier, max(record_value) over earlier) as previous_record,
    count(*) over earlier as earlier_days
from days
window earlier as (
    partition by location_id, record_kind order by weather_date rows between unbounded preceding and 1 preceding
)
qualify earlier_days >= 365
    and if(record_kind = 'coldest', record_value < previous_record, record_value > previous_record)
