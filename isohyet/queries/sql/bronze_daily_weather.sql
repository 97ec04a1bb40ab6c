select * exclude (file_name) from ({{landed}})
