"""Scans of landed responses, wide exports, mapping documents and snapshots."""
