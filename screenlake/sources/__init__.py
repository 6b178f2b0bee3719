"""Sources and sinks: feed specifications, landed CSV files, feed tables and the lake store."""
