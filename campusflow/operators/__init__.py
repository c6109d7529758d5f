"""DataFrame operators of the warehouse: parsing, facts, dimensions, sequences, summaries, reports."""
