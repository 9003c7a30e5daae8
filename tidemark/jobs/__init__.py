"""Job entry points. Each takes input and output paths, writes its tables and returns its result."""
