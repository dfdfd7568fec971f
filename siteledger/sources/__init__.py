"""Schema definitions and table I/O for any file system that Spark supports."""
