"""Full, resumable and incremental warehouse refreshes."""
