"""Sync monitoring reports built from the run logs of any number of installations."""
