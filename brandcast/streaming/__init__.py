"""Incremental versions of the refresh jobs on Structured Streaming."""
