"""Typed scans of the input tables and the parameter sets."""

from wildedge.sources.config import Config, ConfigError, load_config, read_config_table
from wildedge.sources.tables import (
    OBSERVATION_SCHEMA,
    POLYGON_SCHEMA,
    SchemaError,
    read_observations,
    read_polygons,
    select_edition,
    table_path,
)

__all__ = [
    "Config", "ConfigError", "load_config", "read_config_table",
    "OBSERVATION_SCHEMA", "POLYGON_SCHEMA", "SchemaError",
    "read_observations", "read_polygons", "select_edition", "table_path",
]
