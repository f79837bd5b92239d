"""DataFrame-to-DataFrame operators: staging, joins, marts, dashboards, checks."""
