"""Reading landed feeds, routing delivered files, landing CSV text and writing tables."""
