"""DataFrame transforms: CDC decoding, cleaning, joins and merges."""
