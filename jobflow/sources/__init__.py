"""Sources and sinks: the given tables, the versioned table store, the job
generator and the HTTP page source."""
