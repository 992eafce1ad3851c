"""Jobs and queries: read the landed tables of a folder, run the operators, write what is stored."""
