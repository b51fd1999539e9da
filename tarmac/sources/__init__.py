"""Sources and sinks: stored tables, landed CSV folders and code lookups."""
