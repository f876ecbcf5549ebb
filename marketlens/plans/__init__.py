"""Runnable jobs: each reads the tables in a folder and runs one report or load."""
