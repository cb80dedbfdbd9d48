"""DataFrame-to-DataFrame transformations: cleansing, listing, reports, history, quality, sketches, model."""
