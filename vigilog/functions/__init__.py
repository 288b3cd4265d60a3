"""Column-level helpers: JSON reading with the two consumers' rules, blank tests, decoding, time texts."""
