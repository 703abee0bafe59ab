"""Writers for plain tables, incrementally merged tables and per-capture text files."""
