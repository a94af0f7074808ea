"""Column builders: metric rules, labels, field splitting, coercion, dates and device keys."""
