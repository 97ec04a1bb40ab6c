with
known as (with bronze as (from weather_readings where ingested_at <= '2025-07-01') {{silver_of_bronze}}),
latest as (select weather_date, location_id, [{{measures}}] as final from ({{silver}}))
select known.*, [{{measures}}] is distinct from final as revised_later
from known join latest using (weather_date, location_id)
