"""Runnable jobs over a log warehouse folder: one function per report or pipeline."""
