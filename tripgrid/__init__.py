"""GPS trip analytics on Apache Spark: clean routes, road usage, hotspots and map tiles."""

__version__ = "0.1.0"
