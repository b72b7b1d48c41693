"""Reports on how content relates to engagement, and on the quality of the underlying data."""
