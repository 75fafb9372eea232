"""Readers for topic archives, customer files and socket line logs, as tables or streams."""
