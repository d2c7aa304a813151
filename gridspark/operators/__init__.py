"""Lazy ``DataFrame -> DataFrame`` measures."""
