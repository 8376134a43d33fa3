"""Runnable jobs: read the raw tables from a folder and chain the operators."""
