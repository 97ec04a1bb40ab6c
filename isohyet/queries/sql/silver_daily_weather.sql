{{silver}}
