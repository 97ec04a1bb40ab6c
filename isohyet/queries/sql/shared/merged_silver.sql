-- The daily series of the history and the landed rows together. On equal stamps the history wins.
with bronze as (
    from weather_readings
    union all
    select * exclude (file_name) from ({{landed}}) landed
    anti join weather_readings held
        on held.weather_date = landed.weather_date and held.location_id = landed.location_id
        and held.ingested_at is not distinct from landed.ingested_at
        and held.batch_id is not distinct from landed.batch_id
)
{{silver_of_bronze}}
