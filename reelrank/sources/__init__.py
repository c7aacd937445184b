"""Inputs and outputs: declared schemas for the raw tables and a snapshot table store."""
