"""Place name resolution, name-to-ID lookup tables, and tools for maintaining them."""
