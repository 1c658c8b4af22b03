"""Network KPIs: delivery success, on-time performance and volume."""
