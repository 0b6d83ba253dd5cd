"""Sources and sinks: input tables, JSON files, dictionaries and table storage."""
