"""Sources and sinks: tables, cell stores, document exports and text feeds."""
