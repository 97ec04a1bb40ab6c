case
    when precipitation_sum = 0 then 'dry'
    when precipitation_sum < 5 then 'light_rain'
    when precipitation_sum < 20 then 'moderate_rain'
    else 'heavy_rain'
end
