with bronze as (select * exclude (file_name) from ({{landed}})), silver as ({{silver_of_bronze}})
from ({{daily_state}})
