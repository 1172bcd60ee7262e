"""Reading observation tables, delivered CSV lines and fetched reports; writing tables and files."""
