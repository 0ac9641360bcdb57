"""Column expressions: typed JSON fields, positions, loadouts, economy classes, names."""
