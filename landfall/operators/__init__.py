"""Table-agnostic DataFrame-to-DataFrame operators."""
