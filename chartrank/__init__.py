"""Location-aware ranking and keyword search over daily music charts, as PySpark DataFrame jobs."""
