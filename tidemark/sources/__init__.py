"""Sources and sinks: stored tables, landed-line parsers, stream readers and writers."""
