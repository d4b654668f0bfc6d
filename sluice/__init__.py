"""sluice: ingestion and log-processing jobs built on Spark DataFrames.

Records flow source -> envelope -> transforms -> sinks. Every step is a
DataFrame -> DataFrame function, so a job is a chain of ``df.transform`` calls
that Catalyst plans as a whole, in batch or in Structured Streaming.
"""

from sluice.session import prepare_session, read_table, checkpoint_root

__all__ = ["prepare_session", "read_table", "checkpoint_root"]
