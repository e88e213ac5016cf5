"""Report plans and the queries built on them."""
