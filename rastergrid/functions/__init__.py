"""Column expressions shared by the operators: grid references, projections, WKB and bands."""
