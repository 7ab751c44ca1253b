"""Table definitions, readers and the versioned output directory that jobs write to."""
