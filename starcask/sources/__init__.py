"""Source readers, table storage and table naming."""
