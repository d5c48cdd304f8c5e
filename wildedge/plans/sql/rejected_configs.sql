SELECT config_name, parameter, reason
FROM (
  SELECT config_name, 'fuel_cover_ids' AS parameter, CASE WHEN fuel_cover_ids IS NULL THEN 'null' END AS reason FROM wui_config
  UNION ALL
  SELECT config_name, 'residential_attr_ids', CASE WHEN residential_attr_ids IS NULL THEN 'null' END FROM wui_config
  UNION ALL
  SELECT config_name, 'exposure_distance1', CASE WHEN exposure_distance1 IS NULL THEN 'null' WHEN exposure_distance1 < 0 THEN 'negative' END FROM wui_config
  UNION ALL
  SELECT config_name, 'exposure_distance2', CASE WHEN exposure_distance2 IS NULL THEN 'null' WHEN exposure_distance2 < 0 THEN 'negative' END FROM wui_config
  UNION ALL
  SELECT config_name, 'exposure_distance3', CASE WHEN exposure_distance3 IS NULL THEN 'null' WHEN exposure_distance3 < 0 THEN 'negative' END FROM wui_config
)
WHERE reason IS NOT NULL
