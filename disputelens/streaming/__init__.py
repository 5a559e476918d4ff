"""Structured Streaming jobs over an inbox folder of delivered dispute files."""
