"""Structured Streaming jobs: continuous ingest, the live area funnel and live user profiles.

Each job reads files as they land in a folder, keeps its progress in a
checkpoint folder, and writes results as versioned snapshots keyed by the
micro-batch id. A restarted job replays the unfinished batch under the same
id and overwrites that batch's snapshot, so nothing is lost or counted twice.
"""
