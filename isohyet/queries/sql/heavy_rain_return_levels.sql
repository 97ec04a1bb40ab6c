select
    location_id, count(precipitation_sum) as observed_days, count(*) filter (precipitation_sum >= 20) as heavy_days,
    avg(precipitation_sum - 20) filter (precipitation_sum >= 20) as mean_excess_mm,
    365.25::double * heavy_days / observed_days as events_per_year,
    20 + mean_excess_mm * ln(2 * events_per_year) as level_2y_mm,
    20 + mean_excess_mm * ln(10 * events_per_year) as level_10y_mm
from ({{finite_silver}})
group by location_id
having observed_days >= 365 and heavy_days >= 10
