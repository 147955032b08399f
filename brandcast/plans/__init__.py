"""Jobs over a folder of input tables, and the refresh pipelines that write tables."""
