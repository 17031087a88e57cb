"""DataFrame-to-DataFrame operators: filters, joins, ranking, aggregates, sketches."""
