"""DataFrame operators: joins with pre-aggregation, rankings, graphs, sketches."""
