"""Reading the raw inputs and writing tables, CSV exports and JDBC copies."""
