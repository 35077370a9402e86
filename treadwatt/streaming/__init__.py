"""Structured Streaming jobs: continuous ingest into the fact store and continuous quota
decisions. Both keep their progress in a checkpoint folder and can be stopped and
restarted at any point."""
