"""Sources and sinks: raw exports, JSON exports and snapshot folders."""
