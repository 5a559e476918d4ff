"""DataFrame-to-DataFrame operators over disputes and their summaries."""
