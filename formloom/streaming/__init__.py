"""Structured Streaming jobs that keep tables up to date between snapshots.

Each job takes streaming DataFrames and a dedicated folder for its checkpoint and tables. When restarted
on the same folder, it resumes from the checkpoint without losing or duplicating rows.
Clinic entries can arrive years late and must still be processed, so none of the jobs sets a watermark.
"""
