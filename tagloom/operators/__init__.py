"""Reusable DataFrame operators: ranking, sampling, deduplication, segmentation."""
