"""Report writers that run on executors, and the publisher of finished artifacts."""
