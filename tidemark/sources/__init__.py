"""Readers and writers. Locations are paths or URIs on any Hadoop-compatible file system."""
