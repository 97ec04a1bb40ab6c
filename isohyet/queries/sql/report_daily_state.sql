with silver as ({{silver}})
select rank() over (order by weather_date desc, state nulls last) as report_rank, *
from ({{daily_state}})
order by report_rank
