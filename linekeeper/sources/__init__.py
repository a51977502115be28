"""I/O for declared tables, delivered files, versioned output, logs and reports."""
