"""Scheduled pipelines that orchestrate the other packages' jobs. Every step is safe to retry after an interruption."""
