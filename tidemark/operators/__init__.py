"""DataFrame-to-DataFrame operators with no sources or sinks of their own."""
