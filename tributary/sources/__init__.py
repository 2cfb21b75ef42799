"""Readers for landed topic records, text files, counters and dimensions."""
