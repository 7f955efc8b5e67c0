"""Jobs that follow tables as they grow."""
