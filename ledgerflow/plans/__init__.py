"""Whole runs: the batch run that writes every dataset, reruns, snapshot history and backfills."""
