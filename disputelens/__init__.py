"""Spark-native analytics for healthcare payment disputes.

Providers file disputes against payers (insurers) over a bill; an independent
arbitrator decides each one and charges a fee.  This package loads the
quarterly delivered dispute files, reduces them to the current record of each
dispute, summarises them along every dashboard dimension, scores providers for
unusual filing patterns and exports the results.  Every operator is a
DataFrame-to-DataFrame function that composes with ``DataFrame.transform`` and
runs as an ordinary Catalyst plan.
"""

__version__ = "0.1.0"
