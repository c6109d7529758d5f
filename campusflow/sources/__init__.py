"""Reading raw feeds and lookup tables, and writing facts, summaries and dimensions."""
