"""Multi-step jobs that write tables: landing, layers, refresh, merge, ad-hoc SQL."""
