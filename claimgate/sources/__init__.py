"""Sources and sinks: topics, tables, dead letters and logs."""
