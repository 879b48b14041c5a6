"""Whole jobs: read inputs, run the operators, write every side output."""
