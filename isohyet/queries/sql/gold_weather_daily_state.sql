with silver as ({{silver}})
from ({{daily_state}})
