"""Sources and sinks: named sources, JDBC reads and writes, versioned file destinations,
and the control tables of the run log."""
