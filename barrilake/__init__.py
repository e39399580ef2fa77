"""A three-zone data lake on Spark for housing listings and neighborhood statistics."""
