"""Jobs that read a data folder and run reports, incremental loads and rebuilds."""
