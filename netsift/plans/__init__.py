"""End-to-end plans: the scoring pipeline and the batch jobs built on it."""
