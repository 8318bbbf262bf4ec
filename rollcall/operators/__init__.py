"""DataFrame-in, DataFrame-out attendance operators."""
