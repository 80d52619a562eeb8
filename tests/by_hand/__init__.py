"""Tests that run each job on a few boundary-case rows and check hand-computed expected results."""
