"""Column-level helpers: safe casts, UTC time arithmetic, JSON access, text."""
