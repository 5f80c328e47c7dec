"""Feed schemas, readers of delivered tables and raw files, writers of raw files."""
