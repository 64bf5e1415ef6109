"""Sources and sinks: raw logs, the master list, model releases and tables maintained by jobs."""
