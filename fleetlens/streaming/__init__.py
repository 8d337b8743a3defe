"""Structured Streaming loads of field workbooks arriving in a landing folder."""
