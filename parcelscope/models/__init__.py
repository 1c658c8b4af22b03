"""Statistical models that are trained on Spark aggregates and scored with joins."""
