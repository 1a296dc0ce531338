"""Column expressions composed from Spark built-ins and shared by batch and streaming jobs."""
