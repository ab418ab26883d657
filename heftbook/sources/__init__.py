"""Feed schemas, readers, writers and the persistent tables maintained by jobs."""
