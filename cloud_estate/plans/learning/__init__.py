"""Machine learning queries on the flow and access logs."""
