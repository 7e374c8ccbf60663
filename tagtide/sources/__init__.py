"""Inputs: table schemas, streaming feeds, and parsers for raw lines and board messages."""
