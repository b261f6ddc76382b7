"""DataFrame operators that are independent of table names and paths and work on any set of variables."""
