"""Jobs that write tables and files: medallion layers, table maintenance and exports."""
