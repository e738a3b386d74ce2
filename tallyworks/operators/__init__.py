"""Analyses as DataFrame-to-DataFrame transformations. They do not handle paths or publish outputs."""
