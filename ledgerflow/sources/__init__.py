"""Reading input tables, the versioned table store, feed parsing and live fetching."""
