"""Reports for analysts and the dashboard: summaries, rankings and the published extract."""
