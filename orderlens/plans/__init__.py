"""Whole runs composed from the operators: detection pipeline and run presets."""
