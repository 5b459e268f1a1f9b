"""Landing zone readers and table storage."""
