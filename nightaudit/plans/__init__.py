"""DataFrame transformations that build the hotel tables and reports."""
