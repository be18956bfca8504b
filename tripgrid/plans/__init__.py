"""Multi-stage pipelines that combine operators and keep stored tables up to date."""
