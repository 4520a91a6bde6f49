"""Column-level functions: date parsing, code decoding and geodesic distance."""
