"""Multi-step pipelines: the transform, incremental refreshes and the daily run."""
