select * exclude (file_name) from ({{landed}})
union all
select * exclude (origin) from ({{response_days}}) where origin.run_landed and origin.sound
