"""Log and table readers and writers."""
