"""Sources and sinks: catalogs, archives, delimited text, stored tables and databases."""
