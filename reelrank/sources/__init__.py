"""Data sources and sinks: CSV deliveries, input folders, the warehouse and shared scratch space."""
