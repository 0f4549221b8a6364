"""Readers for staged uploads, input tables and change-record streams."""
