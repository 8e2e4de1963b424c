"""Read input tables and landed files, and write results."""
