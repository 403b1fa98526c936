"""DataFrame-to-DataFrame operators.  Each takes many symbols at once."""
