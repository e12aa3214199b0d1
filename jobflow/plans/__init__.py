"""Runnable jobs.  Each job reads its tables, runs operators and, where it
changes state, commits new table versions and records its run."""
