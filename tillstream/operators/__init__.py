"""DataFrame operators: routing, fiscal-text parsers, tabular parsers, mail flattening, alerts."""
