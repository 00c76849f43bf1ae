"""Quality checks, freshness monitoring, and reports that validate the models."""
