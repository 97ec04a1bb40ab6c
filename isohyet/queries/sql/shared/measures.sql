temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, wind_speed_10m_max
