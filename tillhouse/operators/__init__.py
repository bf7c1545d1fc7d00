"""General-purpose, skew-resistant DataFrame operators: no single hot key determines task size."""
