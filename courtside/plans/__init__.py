"""End-to-end plans: from landed feeds to staging, warehouse, reports and pages."""
