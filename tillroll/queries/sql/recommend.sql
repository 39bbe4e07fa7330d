SELECT * FROM {{named_suggestions}}
