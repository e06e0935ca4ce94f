"""Table I/O: schemas, validated reads, atomic publishing, staging and scratch storage."""
