"""DataFrame -> DataFrame operators: staging, warehouse, analytics, quality checks and audits."""
