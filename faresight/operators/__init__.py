"""Table operators: filters, joins, aggregations, windows, top-k, set
operations, table loads and data-quality checks."""
