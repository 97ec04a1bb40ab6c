with bronze as (select * exclude (file_name) from ({{landed}}))
{{silver_of_bronze}}
