SELECT DISTINCT * FROM {{lines}}
