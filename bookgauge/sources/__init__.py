"""Data sources and sinks: data directories, CSV deliveries and warehouse tables."""
