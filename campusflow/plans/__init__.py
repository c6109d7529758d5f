"""Ready-made jobs over a folder of input tables: the named queries and the warehouse build."""
