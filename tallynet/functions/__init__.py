"""Column expressions for parsing, labels, statistics and deterministic random sampling."""
