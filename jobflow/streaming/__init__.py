"""Structured Streaming jobs: the scheduled refresh, the job generator and
the monitors, each restartable from its checkpoint."""
