"""Pure functions that build column expressions."""
