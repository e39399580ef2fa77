"""Statistical models of prices, unemployment and places."""
