"""Incremental loads over arriving daily log files."""
