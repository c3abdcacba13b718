"""Queries over the three networks and the raw feeds, each ``(spark, data_dir) -> DataFrame``."""
