"""Storage for output tables and for intermediate results that must survive executor loss."""
