-- The default parameter row.
SELECT * FROM wui_config WHERE config_name = 'default'
