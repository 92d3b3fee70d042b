"""Sources and sinks: raw inputs (landed tables or portal files) and the layered table store."""
