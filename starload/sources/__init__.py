"""Sources and sinks: operational exports, the raw landing area, JDBC, HTTP, the table store."""
