"""DataFrame-to-DataFrame building blocks: counting, ranking and sketching."""
