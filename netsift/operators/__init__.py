"""DataFrame operators: each takes and returns a DataFrame (or builds a Column)."""
