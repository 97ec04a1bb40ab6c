select
    * exclude (source, source_url, origin, ingested_at, batch_id),
    {{precipitation_class}} as precipitation_class, ingested_at, batch_id
from ({{response_days}})
where weather_date is not null
qualify row_number() over (
    partition by weather_date, location_id
    order by ingested_at desc, batch_id desc, origin.response_id desc, origin.day_index desc
) = 1
