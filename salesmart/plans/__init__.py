"""Jobs with side effects: refreshes, merges, catalog tables and sinks."""
