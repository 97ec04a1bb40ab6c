-- The daily series of a relation named bronze.
select distinct on (weather_date, location_id)
    * exclude (source, source_url, ingested_at, batch_id),
    {{precipitation_class}} as precipitation_class, ingested_at, batch_id
from bronze
where weather_date is not null and location_id is not null
order by weather_date, location_id, ingested_at desc nulls last, batch_id desc nulls last
