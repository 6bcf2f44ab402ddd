"""Jobs: each reads a folder of tables and returns (and where asked, writes) a result."""
