"""Profiling and exploratory analysis of training and incoming data."""
