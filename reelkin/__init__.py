"""Item-based film recommendations on Spark, from ingesting raw ratings to serving recommendation lists."""
