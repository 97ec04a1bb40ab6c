select distinct * from weather_readings
