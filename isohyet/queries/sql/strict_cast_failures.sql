from ({{failures}}) where ends_with(file_name, '.jsonl')
