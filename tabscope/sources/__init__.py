"""Reading tables and sources; writing reports."""
