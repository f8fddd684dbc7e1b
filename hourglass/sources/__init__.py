"""Sources and sinks: project tables, CSV and Excel exports, stage tables and report datasets."""
