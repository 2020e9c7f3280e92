"""Complete jobs: the daily batch, the incremental summary, the daily refresh."""
