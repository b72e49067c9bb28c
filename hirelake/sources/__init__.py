"""Sources and sinks: the board registry, saved feed pages, feed payloads,
Bronze NDJSON files, snapshot tables and the table catalog."""
