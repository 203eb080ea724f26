"""Flight on-time analytics on Spark: delay rankings, itineraries and token counts."""

__version__ = "0.1.0"
