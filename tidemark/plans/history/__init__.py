"""Tables and trends built from monitoring report files."""
