"""Jobs: the monthly run with resumable stages, and one entry point per report or check."""
