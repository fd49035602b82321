"""Writers of job outputs and the keyed tables that batches and streams update."""

from couponlens.sinks.changes import read_latest
from couponlens.sinks.keyed_table import add_counts, read_table
from couponlens.sinks.text import write_predictions, write_report, write_tsv

__all__ = ["add_counts", "read_latest", "read_table", "write_predictions", "write_report",
           "write_tsv"]
