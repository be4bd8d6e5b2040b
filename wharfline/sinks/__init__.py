"""Writers for reports, tables and individual files."""
