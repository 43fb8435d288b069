"""Row-level and grouped operators: cleaning, dimensions and keys, the fact, quality gates, sketches."""
