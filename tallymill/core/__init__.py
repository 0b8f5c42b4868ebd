"""Core utilities shared by all packages: settings, scratch storage and literal DataFrames."""
