"""Products and order lines: best sellers, stock and fulfilment."""
