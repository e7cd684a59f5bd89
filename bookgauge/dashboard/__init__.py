"""Portfolio dashboard tables, built for a single filter selection or for many saved selections."""
