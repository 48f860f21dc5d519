"""Domain-agnostic DataFrame operators that take keys and column names as arguments."""
