"""Table I/O for plain folders, snapshot-versioned database folders and scratch storage."""
