"""Composed jobs: model runs, report storage, sinks and ready-to-run entry points."""
