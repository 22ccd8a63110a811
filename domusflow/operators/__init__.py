"""Generic DataFrame operators the listing plans are assembled from."""
