"""Statistics for distribution plots and two-sample tests."""
