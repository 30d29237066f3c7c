"""Column expressions and executor-side Python helpers (``batches``, ``png``, ``pixels``)."""
