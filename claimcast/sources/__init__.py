"""I/O for input tables, CSV files, scratch tables, versioned outputs and models."""
