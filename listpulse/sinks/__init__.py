"""Writers for persistent tables and the Prometheus text exposition format."""
