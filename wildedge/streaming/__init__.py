"""Incremental upkeep of stored products as new deliveries arrive."""
