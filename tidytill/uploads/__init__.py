"""CSV files uploaded by branches, stored as a table of files and a table of their lines."""
