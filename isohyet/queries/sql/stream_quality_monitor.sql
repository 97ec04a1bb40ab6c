select
    ingested_at::date as ingest_date, count(*) as row_count,
    count(*) - count(weather_date) as null_dates, count(*) - count(location_id) as null_locations,
    count(*) - count(batch_id) as null_batches,
    count(*) filter (len([value for value in [{{measures}}] if not isnan(value)]) < 6) as incomplete_rows,
    null_dates + null_locations + null_batches = 0 as passed
from weather_readings
group by ingest_date
