"""Inputs and outputs: panel files, lake files and CSV lines, and catalog tables and views."""
