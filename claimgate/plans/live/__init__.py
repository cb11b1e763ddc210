"""Jobs that build the live tables from an extract."""
