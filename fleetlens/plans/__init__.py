"""Jobs of the pipeline; ``queries`` exposes each as a function of (spark, path)."""
