"""Readers and writers for delimited text, media directories, dataset splits and keyed tables."""
