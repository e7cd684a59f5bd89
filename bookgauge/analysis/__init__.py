"""Portfolio analyses beyond the dashboard: rankings, segments, exposure and time series."""
