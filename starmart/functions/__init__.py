"""Column expressions: parsing, decoding and repair rules shared by batch and streaming jobs."""
