import pytest

from wildedge.sources.config import Config, ConfigError, load_config, validate_configs
from wildedge.sources.tables import table_path


def test_shipped_sets(spark, data_root):
    src = table_path(f"{data_root}/sf0.001", "wui_config")
    accepted, rejected = validate_configs(spark, src)
    assert set(rejected) == {"missing_distance", "negative_distance"}
    assert len(accepted) == 8
    assert load_config(spark, src, "default") == Config()
    with pytest.raises(ConfigError):
        load_config(spark, src, "negative_distance")
    with pytest.raises(ConfigError):
        load_config(spark, src, "Default")


def test_zero_distance_allowed_and_empty_list_allowed():
    assert Config(exposure_distance1=0.0).distances[0] == 0.0
    assert Config(fuel_cover_ids=()).fuel_cover_ids == ()
    with pytest.raises(ConfigError):
        Config(exposure_distance2=None)
