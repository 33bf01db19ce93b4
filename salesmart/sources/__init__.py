"""Sources and sinks: raw-table reader, landing-log parser and the all-or-nothing table store."""
