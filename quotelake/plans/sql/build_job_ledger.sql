SELECT * FROM {{runs}}
