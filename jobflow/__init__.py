"""jobflow: contact-enrichment job records on Spark.

Layers: an upstream job table, paged JSON envelopes, a raw bronze table
(one raw record per job id, with lineage), a typed gold table, and control
events of ingestion and refresh runs.  Everything is expressed with the
DataFrame API so Catalyst plans it and Tungsten runs it; Python only
orchestrates writes.
"""

__version__ = "0.1.0"
