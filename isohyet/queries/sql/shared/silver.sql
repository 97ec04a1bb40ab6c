with bronze as (from weather_readings)
{{silver_of_bronze}}
